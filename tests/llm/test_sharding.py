from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hourlake.llm.sharding import split_by_size


def by_shard(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    return shards


def test_sizes_are_near_equal_slots_have_no_gaps_and_copies_stay_together(spark):
    # 20,000 rows; one text holds a third of them, another 2%, the rest come once or twice.
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.expr("CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'warm' ELSE cast(id div 2 AS string) END").alias("text"),
        F.expr("CASE WHEN id = 77 THEN 90000 ELSE 8 + id % 3 * 400 END").alias("size"),
    ).withColumn("content", F.xxhash64("text"))
    rows = split_by_size(docs, "content", "size", "doc_id", 24).collect()
    shards = by_shard(rows)
    sizes = [sum(r["size"] for r in shards[s]) for s in range(24)]
    assert len(rows) == 20_000 and max(sizes) - min(sizes) < 0.02 * sum(sizes) / 24 + 1208
    assert all(sorted(r.slot for r in shard) == list(range(len(shard))) for shard in shards.values())
    homes = defaultdict(set)
    for r in rows:
        homes[r.text].add(r.shard)
    assert [t for t, at in homes.items() if len(at) > 1] in ([], ["hot"])
    again = split_by_size(docs.repartition(7), "content", "size", "doc_id", 24).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}


@pytest.mark.parametrize("rows", [[], [(None, None, None, 9)], [(1, 5, 10, 9), (1, 5, 10, 9), (2, None, None, None)]])
def test_few_null_and_repeated_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, content long, size long, Shard int")
    got = split_by_size(docs, "content", "size", "doc_id", 4)
    assert {c.lower() for c in got.columns} == {"doc_id", "content", "size", "shard", "slot"}
    for shard in by_shard(got.collect()).values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
