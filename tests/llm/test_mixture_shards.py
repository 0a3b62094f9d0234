"""Shards of rows made up for the tests: sizes, slots and the mixture of sources."""

import zlib
from collections import Counter

import pytest

from matchtally.llm.mixture_shards import mixture_shards, write_shards

DOCS = "doc_id long, source string, text string, shard string, _at long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}", f"text {i} é", "x", 1) for i in range(900)]
    rows += [(900, None, None, "x", 1), (901, None, "", None, None), (None, "lone", "a" * 50_000, None, None), (5, "big", "text 5 é", "x", 1)]
    return spark.createDataFrame(rows, DOCS)


def test_shards_are_level_whole_and_mixed(docs):
    found = mixture_shards(docs, shards=8).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in docs.collect())
    rows = Counter(r.shard for r in found)
    assert set(rows) == set(range(8)) and max(rows.values()) - min(rows.values()) <= 1
    assert Counter((r.shard, r.slot) for r in found) == Counter((s, i) for s, n in rows.items() for i in range(n))
    # A cut may fall between the rows of any other source, so a large source can be off by its share of them.
    totals = Counter(r.source for r in found)
    for source, total in totals.items():
        parts = Counter(r.shard for r in found if r.source == source)
        assert all(abs(parts[s] - total / 8) <= 1 + len(totals) * total / len(found) for s in range(8))


def test_sizes_and_checksums_are_those_of_the_texts(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in mixture_shards(docs).collect():
        assert r.size == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())


def test_the_seed_decides_the_order(docs):
    def places(seed):
        return sorted((str(r.doc_id), r.text_crc32, r.shard, r.slot) for r in mixture_shards(docs, seed=seed).collect())

    assert places(1) == places(1) != places(2)


def test_written_shards_hold_every_document_once(spark, docs, tmp_path):
    write_shards(docs.drop("shard"), str(tmp_path / "shards"), shards=3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r["count"] for r in back.groupBy("shard").count().collect()) == [301, 301, 302]
    assert sorted(str(r.doc_id) for r in back.collect()) == sorted(str(r.doc_id) for r in docs.collect())


def test_no_documents_give_no_shards(spark):
    assert mixture_shards(spark.createDataFrame([], DOCS)).collect() == []
