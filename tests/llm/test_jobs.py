"""What the jobs return on small, odd tables, column by column, against plain Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer as Reference

from hourlake.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, odd):
    return {r.doc_id: r for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}


@pytest.fixture(scope="module")
def vectors(spark, odd):
    """All rows by id, and the unit vectors of those that have a direction."""
    rows = {r.vec_id: r for r in spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect()}
    good = {}
    for i, r in rows.items():
        x = np.array([np.nan if v is None else v for v in r.embedding or [0.0]], float)
        if np.isfinite(x).all() and x.any():
            good[i] = x
    return rows, good


@pytest.fixture(scope="module")
def reference():
    return Reference.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def by_id(df):
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


def test_shards(spark, odd, documents):
    got, shards = by_id(jobs.shard_documents(spark, odd)), defaultdict(list)
    for i, r in got.items():
        text = (documents[i].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 8, crc32(text), "bytes", None)
        shards[r.shard].append(r)
    assert set(got) == set(documents) and set(shards) <= set(range(24))
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())


def test_quality_and_toxicity(spark, odd, documents):
    quality, toxicity = by_id(jobs.score_quality(spark, odd)), by_id(jobs.score_toxicity(spark, odd))
    assert set(quality) == set(toxicity) == set(documents)
    for i, r in quality.items():
        assert r.held_out == toxicity[i].held_out == held_out(i)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        assert 0 <= toxicity[i].severity <= 3 and toxicity[i].toxic == (toxicity[i].chance >= 0.3)


def test_near_duplicates(spark, odd, documents):
    got, copies, classes = by_id(jobs.near_duplicates(spark, odd)), defaultdict(set), defaultdict(list)
    for i, r in got.items():
        copies[documents[i].text or ""].add(r.class_id)
        classes[r.class_id].append(i)
    assert set(got) == set(documents) and all(len(found) == 1 for found in copies.values())
    assert all(first == min(own) for first, own in classes.items())
    assert all(r.kept == (i == r.class_id) for i, r in got.items())


def test_tokens_and_packed_pieces(spark, odd, documents, reference):
    ids = {i: reference.encode(r.text or "", add_special_tokens=False).ids for i, r in documents.items()}
    got = by_id(jobs.tokenize_documents(spark, odd))
    for i, own in ids.items():
        back = reference.decode(own, skip_special_tokens=False)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, own)), back)]
        assert list(got[i]) == [i, len(own), *digests]
    pieces = defaultdict(list)
    for r in jobs.pack_documents(spark, odd).collect():
        pieces[r.doc_id].append(r)
    assert set(pieces) == set(ids)
    for i, own in pieces.items():
        whole, at = np.array([*ids[i], 1], "<u4"), 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.offset) == (at, len(whole), 0)
            assert r.length & (r.length - 1) == 0 and r.ids_crc32 == crc32(whole[at : at + r.length].tobytes())
            at += r.length
        assert at == len(whole)


def test_repeated_passages(spark, odd, documents):
    words = {i: WORD.findall(r.text or "") for i, r in documents.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = by_id(jobs.substring_dedup(spark, odd))
    for i, w in words.items():
        gone = {at + j for at in range(len(w) - 34) if seen[tuple(w[at : at + 35])] > 1 for j in range(35)}
        kept = " ".join(x for at, x in enumerate(w) if at not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_mixed_sources(spark, odd, documents):
    got, sizes, taken, target = by_id(jobs.mix_documents(spark, odd)), Counter(), Counter(), {}
    for i, r in got.items():
        assert r["size"] == len(WORD.findall(documents[i].text or "")) and 0 <= r.taken <= 3 * r["size"]
        source = documents[i].source
        sizes[source] += r["size"]
        taken[source] += r.taken
        target[source] = r.target
    assert all(r.source_size == sizes[documents[i].source] for i, r in got.items())
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes) and set(got) == set(documents)


def test_archived_pages(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(os.path.join(odd, "pages.parquet")).collect()}
    got = by_id(jobs.archive_pages(spark, odd))
    holder = {html: max(i for i in pages if pages[i] == html) for html in pages.values() if len(html) >= 1000}
    for i, html in pages.items():
        first = holder.get(html, i)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_nearest_vectors(spark, odd, vectors):
    rows, good = vectors
    ids, x = np.array(list(good)), np.stack(list(good.values()))
    got = defaultdict(list)
    for r in jobs.search_embeddings(spark, odd).orderBy("query_id", "rank").collect():
        assert r.rank == len(got[r.query_id]) + 1 and abs(r.score - good[r.query_id] @ good[r.vec_id]) < 1e-9
        got[r.query_id].append((-r.score, r.vec_id))
    assert set(got) == {i for i in good if i % 20 == 0} and all(own == sorted(own) for own in got.values())
    found = 0
    for i, own in got.items():
        order = [v for v in ids[np.lexsort((ids, -np.round(x @ good[i], 9)))] if v != i][:20]
        found += len({v for _, v in own} & set(order)) / len(order)
    assert found >= 0.9 * len(got)


def test_linked_vectors(spark, odd, vectors):
    rows, good = vectors
    got, near = by_id(jobs.link_embeddings(spark, odd)), defaultdict(set)
    for i, a in good.items():
        for j, b in good.items():
            if i < j and rows[i].label is not None and rows[i].label == rows[j].label:
                if a @ b >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b):
                    near[i].add(j), near[j].add(i)
    assert set(got) == set(rows) and {i: r.n_links for i, r in got.items() if r.n_links} == {i: len(n) for i, n in near.items()}
    assert all(r.kept == (i == r.component_id) and (near[i] or r.component_id == i) for i, r in got.items())
