import gzip
import hashlib
import os

from hourlake.llm.archive import normalise_archives, plan_records, read_records, write_archives

KIND = "page_id long, url string, html string"


def test_round_trip(spark, scratch):
    big, other = "é<p>\r\n\r\n" * 300, "x" * 2_000_000
    rows = [(1, "http://a.example/ b", big), (2, None, big), (3, "u", big), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", ""), (8, "u", other), (-9, "u", "x" * 1000), (10, "u", "x" * 1000)]
    pages = spark.createDataFrame(rows, KIND).repartition(3)
    raw = write_archives(plan_records(pages), scratch)
    made = normalise_archives(raw, scratch)
    got = {r.page_id: r for r in read_records(made, scratch).collect()}
    assert len(got) == len(rows)
    refers = {1: 3, 2: 3, -9: 10}
    for page_id, _, html in rows:
        r, payload = got[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.refers_to == refers.get(page_id)
        assert r.record_type == ("revisit" if page_id in refers else "response")
        assert r.payload == (None if page_id in refers else payload)
    # Each index entry is a gzip member of its own that holds one whole record.
    for path, index, records in made.collect():
        data = open(path, "rb").read()
        places = [line.split(" ", 2) for line in open(index)]
        assert len(places) == records and sum(int(n) for _, n, _ in places) == len(data)
        for offset, length, name in places:
            record = gzip.decompress(data[int(offset) : int(offset) + int(length)])
            assert record.startswith(b"WARC/1.1\r\n") and name.strip().encode() in record and record.endswith(b"\r\n\r\n")


def test_archives_are_cut_at_a_size_and_handled_by_a_task_each(spark, scratch):
    pages = spark.range(0, 60, 1, 6).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(cast(id AS string), 512), 200) AS html")
    records = plan_records(pages).repartition(6)
    made = normalise_archives(write_archives(records, scratch), scratch)
    assert made.count() == made.rdd.getNumPartitions() == 6
    busy = made.rdd.mapPartitions(lambda rows: [len(list(rows))]).collect()
    assert busy == [1] * 6 and sum(r.records for r in made.collect()) == 60
    small = write_archives(records.coalesce(1), scratch, archive_bytes=1)
    assert small.count() > 1 and read_records(normalise_archives(small, scratch), scratch).count() == 60


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], KIND)
    made = normalise_archives(write_archives(plan_records(none), scratch), scratch)
    assert read_records(made, scratch).count() == 0 and not os.listdir(scratch)
