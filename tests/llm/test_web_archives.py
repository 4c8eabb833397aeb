"""Archives hold every page once read back, and each payload once."""

import base64
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from nightjar.llm import web_archives as W

PAGES = "page_id long, url string, html string, path string"


def round_trip(pages, folder, min_bytes=0):
    index = W.write_crawl(pages, f"{folder}/crawl")
    archives = W.write_deduplicated(W.resolve_revisits(index, min_bytes), f"{folder}/deduplicated")
    return index, archives, W.read_archives(archives)


def expected(rows, min_bytes=0):
    first, out = {}, {}
    for page_id, url, html, _ in sorted(rows, key=lambda r: r[0]):
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id) if len(payload) >= min_bytes else page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = original != page_id
        out[page_id] = (url, "revisit" if revisit else "response", digest, len(payload), original if revisit else None, None if revisit else payload)
    return out


def test_every_page_comes_back(spark, scratch_dir):
    rng = random.Random(1)
    texts = [None, "", "é\r\n\r\nWARC/1.1\r\n", "x" * 700_000, *(f"<p>{rng.random()}</p>" for _ in range(40))]
    rows = [(i, rng.choice([None, f"https://example.org/é?{i}"]), rng.choice(texts) if i % 3 else "<p>shared</p>", "own") for i in rng.sample(range(10_000), 900)]
    for min_bytes in (0, 5):
        index, archives, back = round_trip(spark.createDataFrame(rows, PAGES).repartition(5), f"{scratch_dir}/{min_bytes}", min_bytes)
        got = {r["page_id"]: (r["url"], r["record_type"], r["payload_digest"], r["payload_bytes"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"])) for r in back.collect()}
        assert got == expected(rows, min_bytes) and back.count() == len(rows)
    assert archives.agg(F.sum("size")).first()[0] > 0 and index.count() == len(rows)
    with gzip.open(archives.first()["path"]) as file:
        assert file.readline() == b"WARC/1.1\r\n"


def test_null_and_repeated_ids_and_no_pages(spark, scratch_dir):
    rows = [(None, "a", "same", ""), (7, "b", "same", ""), (7, "c", "same", ""), (None, "d", "other", "")]
    back = round_trip(spark.createDataFrame(rows, PAGES), f"{scratch_dir}/odd")[2].collect()
    assert sorted((r["payload_bytes"], r["record_type"], r["refers_to"] or 0) for r in back) == [(4, "response", 0), (4, "revisit", 7), (4, "revisit", 7), (5, "response", 0)]
    assert next(r for r in back if r["record_type"] == "response" and r["payload_bytes"] == 4)["page_id"] == 7
    assert round_trip(spark.createDataFrame([], PAGES), f"{scratch_dir}/none")[2].count() == 0
