"""Rows brought together by partition in compressed blocks of columns.

Event rows are over 100 columns wide, and most of their values repeat those of the rows
around them.  Shuffled one by one they take many times the bytes that they take in a
Parquet file.  Each task therefore packs its rows of the same partitions column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of rows that a task gathers before it packs them, so that blocks aren't cut too small.
GATHERED_BYTES = 32 << 20
#: Rows of one block, so that large partitions can be split.
BLOCK_ROWS = 10_000


def balanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """The rows of ``df``, rebalanced so that those of a partition lie in few tasks.

    Adaptive execution joins small partitions and splits large ones, by the bytes of their blocks.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    to = F.pmod(F.hash(*partition_cols), F.lit(parts))
    blocks = df.select(to.alias("to"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")).mapInArrow(_pack, "to int, block binary")
    return blocks.hint("rebalance", "to").mapInArrow(_unpack, df.schema)


def _pack(batches):
    """One row for each block, with the number that its rows have in common."""
    gathered, size = [], 0
    for batch in batches:
        gathered.append(batch)
        size += batch.nbytes
        if size >= GATHERED_BYTES:
            yield _blocks(gathered)
            gathered, size = [], 0
    if gathered:
        yield _blocks(gathered)


def _blocks(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    to = np.concatenate([np.asarray(b.column(0)) for b in batches])
    rows = pa.Table.from_batches([pa.RecordBatch.from_struct_array(b.column(1)) for b in batches])
    if (to[1:] < to[:-1]).any():
        order = np.argsort(to, kind="stable")
        to, rows = to[order], rows.take(order)
    used, edges = np.unique(to, return_index=True)
    found = []
    for part, begin, end in zip(used, edges, np.append(edges[1:], len(to))):
        for at in range(begin, end, BLOCK_ROWS):
            found.append((part, _packed(rows.slice(at, min(BLOCK_ROWS, end - at)))))
    return pa.record_batch([pa.array([p for p, _ in found], pa.int32()), pa.array([b for _, b in found], pa.binary())], ["to", "block"])


def _packed(rows: pa.Table) -> bytes:
    """A Parquet file, compressed as a whole, since its columns are short."""
    file, sink = pa.BufferOutputStream(), pa.BufferOutputStream()
    pq.write_table(rows, file, compression="none", write_statistics=False)
    with pa.CompressedOutputStream(sink, "zstd") as packed:
        packed.write(file.getvalue())
    return sink.getvalue().to_pybytes()


def _unpack(batches):
    for batch in batches:
        for block in batch.column(1):
            with pa.CompressedInputStream(pa.BufferReader(block.as_buffer()), "zstd") as packed:
                yield from pq.read_table(pa.BufferReader(packed.read()), use_threads=False).to_batches()
