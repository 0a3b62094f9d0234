"""Corpus jobs against brute force, round trips and held-out labels, on small rows made up for the tests."""

import itertools
import base64
import hashlib
import json
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchtally.llm import (bin_packing, exact_dedup, near_dedup, piece_codec, quality, repeated_passages, secret_scan,
                            toxicity, vector_search, warc_index)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"
ODD = [None, "", " \n\t", "a", "a ", "A", "word " * 3000, "é" * 150, "é" * 150, "日本語 " * 60, "\u0000x"]


def prose(seed: int, n: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1)
    edited = base.split()
    edited[60] = "changed"
    items = [*ODD, base, base, base + " ", " ".join(edited), prose(2) + base[:300], prose(3)]
    return dict(enumerate(items))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", None, "x") for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_equal_grouping_by_text(docs, texts):
    groups: dict[str, list] = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.exact_copies(docs).collect()} == want


def test_exact_copies_without_an_id_come_last_among_equals(spark):
    def kept(*rows):
        docs = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in rows], DOCS)
        return sorted(((r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_copies(docs).collect()), key=str)

    assert kept((None, "a b "), (5, "ab")) == [(5, None, 2), (None, None, 2)]
    assert kept((None, "a b"), (5, "ab "), (3, "ab")) == [(3, 5, 3), (5, 5, 3), (None, 5, 3)]


def test_golomb_codes_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 2 ** 64, 1000, np.uint64))
    for part in (values, values[:1], values[:0]):
        assert (exact_dedup.golomb_decode(len(part), *exact_dedup.golomb_encode(part)) == part).all()


def test_near_copies_join_edited_texts_only(docs):
    found = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    assert found[11] == found[12] == found[13] == found[14] == 11
    assert found[15] == 15 and found[16] == 16 and found[0] == 0 and found[1] == 1


def test_near_copies_meet_within_a_large_family(spark):
    # 300 texts fill in one template and are not alike enough; pairs of them share more.
    words, texts = prose(1, 800).split(), []
    for i in range(150):
        own = prose(1000 + i, 140).split()
        texts += [" ".join(words + own), " ".join(words + own[:70] + prose(5000 + i, 70).split())]
    sets = []
    for text in texts:
        _, value, count = near_dedup.shingles([text])
        sets.append((value, near_dedup.weight(count)))
    assert near_dedup.similarity(sets[0], sets[2]) < 0.8 < near_dedup.similarity(sets[0], sets[1])
    found = {r.doc_id: r.class_id for r in near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: i - i % 2 for i in range(300)}


def brute_force_classes(texts: list[str]) -> list[int]:
    """For each text, the first text it is linked to through pairs with a similarity of 0.8 or more."""
    sets = [(value, near_dedup.weight(count)) for t in texts for _, value, count in [near_dedup.shingles([t])]]
    names = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if names[i] != names[j] and near_dedup.similarity(sets[i], sets[j]) >= 0.8:
                low, high = sorted((names[i], names[j]))
                names = [low if n == high else n for n in names]
    return names


@pytest.mark.parametrize("block", [16, 4096])
def test_near_copies_equal_brute_force_in_a_crowded_family(spark, monkeypatch, block):
    # All texts share a template; how much of it each one changes decides which of them are alike.
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    draw, template, texts = random.Random(3), prose(1, 300).split(), []
    for i in range(90):
        own = list(template)
        for at in draw.sample(range(300), draw.randint(2, 16)):
            own[at] = f"w{i}x{at}"
        texts.append(" ".join(own + own[:draw.choice([0, 0, 40])]))
    found = near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = brute_force_classes(texts)
    assert 1 < len(set(want)) < 90 and [r.class_id for r in sorted(found)] == want


def test_near_copies_judge_rows_without_an_id_or_with_a_repeated_one_by_their_text(spark):
    edited = lambda seed: prose(seed) + " end"
    rows = [(None, prose(1)), (4, edited(1)), (7, prose(2)), (7, prose(3)), (9, edited(2)), (8, edited(3)), (None, prose(4)), (None, "")]
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.class_id) for r in found), key=str) == sorted(
        [(None, 4), (4, 4), (7, 7), (7, 7), (9, 7), (8, 7), (None, None), (None, None)], key=str)


def test_likely_pairs_miss_no_pair_that_is_alike():
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(60):
        base = np.arange(400, dtype=np.uint32) * 7919
        value = np.unique(np.concatenate([base[draw.random(400) < draw.choice([0.85, 0.95, 1])], draw.integers(2 ** 31, 2 ** 32, draw.integers(0, 60), np.uint32)]))
        sets.append((value, np.where((value % 5 == 0) ^ (draw.random(len(value)) < 0.02), 3, 1).astype(np.uint32)))
    batch = pa.RecordBatch.from_arrays([pa.array(range(60)), *(pa.array([x[k].astype("<u4").tobytes() for x in sets], pa.binary()) for k in (0, 1))], ["node", "shingles", "counts"])
    rows = pa.Table.from_batches(near_dedup._odd_bits([batch])).to_pandas()
    rows["class"] = rows.node
    likely = {(int(a), int(b)) for u, v in near_dedup.likely_pairs(rows, rows, 0.8) for a, b in zip(u, v)}
    weighted = [(v, near_dedup.weight(c)) for v, c in sets]
    alike = {(i, j) for i in range(60) for j in range(60) if i != j and near_dedup.similarity(weighted[i], weighted[j]) >= 0.8}
    assert alike and alike <= likely and len(likely) < 60 * 59


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_copies_are_dropped_row_by_row(spark, stage):
    rows = [(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(3)), (8, prose(4)), (8, prose(5)), (None, prose(6)), (9, prose(6)), (5, prose(6))]
    got = stage(spark, spark.createDataFrame([(i, t, None, "s", None, "x") for i, t in rows], DOCS), "")
    assert got.columns == [x.split()[0] for x in DOCS.split(", ")]
    want = {(None, prose(1)), (None, prose(2)), (7, prose(3)), (8, prose(4)), (8, prose(5)), (5, prose(6))}
    assert got.count() == len(want) and {(r.doc_id, r.text) for r in got.collect()} == want


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[i] = bytes(x for x, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs).collect()} == want


def test_packed_sequences_hold_every_piece_once(docs):
    rows = bin_packing.pack_documents(docs, capacity=64).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length))
    for places in [*by_sequence.values(), *by_doc.values()]:
        at = 0
        for start, length in sorted(places):
            assert start == at
            at += length
    assert max(sum(n for _, n in x) for x in by_sequence.values()) <= 64 and len(by_doc) == docs.count()


def test_secrets_are_reported_only_with_their_structure():
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'made up'})}.c2lnbmF0dXJl"
    integer = b"\x02\x01\x05"
    key = base64.b64encode(b"\x30" + bytes([27 + 9]) + integer * 9 + b"\x02\x07" + b"1234567").decode()
    broken = base64.b64encode(b"\x30\x7f" + integer * 12).decode()
    kinds = lambda text: [k for _, _, k in secret_scan.find_secrets(text)]
    assert kinds(f"see {token} end") == ["jwt"] and kinds(f"see {key} end") == ["der"] and kinds(f"see {broken} end") == []
    assert kinds("password = hunter22 AKIA" + "A" * 16) == ["assign", "access"]
    assert secret_scan.redact("my token: abcdef123 stays") == "my [secret] stays" and secret_scan.redact("clean") == "clean"


def test_keys_end_where_their_encoding_ends():
    # Keys made up for the test: the layout is that of a PKCS#8 P-256 key and of an Ed25519 public key, the content is not.
    inner = b"\x02\x01\x00" + b"\x30\x13\x06\x07" + bytes(7) + b"\x06\x08" + bytes(8) + b"\x04\x6d" + b"\xfb" * 109
    body = base64.b64encode(b"\x30\x81" + bytes([len(inner)]) + inner).decode()
    assert len(inner) == 135 and "=" not in body
    lines = "\n".join(body[i:i + 64] for i in range(0, len(body), 64))
    public = base64.b64encode(b"\0\0\0\x0bssh-ed25519\0\0\0\x20" + b"\xfb" * 32).decode()
    head, foot = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    for text, keys in ((f"{head}\n{lines}\n{foot}\n", [lines]), (f"{head}{body}{foot}", [body]), (f"{head}\r\n{body}\r\n{foot}", [body]),
                       (f"{lines}\nplain words follow", [lines]), (f"{body}\n{body}", [body, body]),
                       (f"{lines.replace('+', '-').replace('/', '_')}\n{foot}", [lines.replace("+", "-").replace("/", "_")]),
                       (f"ssh-ed25519 {public}\nssh-ed25519 {public}\n", [public, public])):
        assert [text[a:b] for a, b, k in secret_scan.find_secrets(text) if k in ("der", "ssh")] == keys


def test_archives_give_back_every_page(spark):
    pages = [(3, "http://b.example/x", "same"), (1, "http://a.example/?q", "same"), (2, None, None), (4, "http://a.example/?q", "é\r\n\r\nWARC/1.1\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = warc_index.run_folder(spark, "archives")
    warc_index.write_archives(df, path, F.timestamp_seconds("page_id"))
    got = warc_index.merge_index(warc_index.read_archives(spark, path)).collect()
    assert [r.page_id for r in got] == [2, 1, 4, 3]
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in got} == {
        1: ("response", None, 4), 2: ("response", None, 0), 3: ("revisit", 1, 4), 4: ("response", None, 16)}


def test_runs_merge_in_order():
    draw = random.Random(5)
    runs = [sorted(draw.randrange(100) for _ in range(n)) for n in (0, 7, 1, 30, 12)]
    assert list(warc_index.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_chunked_piece_ids_equal_the_library(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode = piece_codec.lattice(model).processor.encode
    got = {r.doc_id: r.ids for r in piece_codec.encode_documents(docs, model, chunk=40).collect()}
    assert got == {i: encode(t or "") for i, t in texts.items()}


def test_repeated_long_texts_keep_all_their_rows(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(1)), (None, prose(1)), (3, "short"), (3, "short")]
    got = piece_codec.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), model, chunk=40).collect()
    encode = piece_codec.lattice(model).processor.encode
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted((str(i), encode(t)) for i, t in rows)


def test_nearest_vectors_equal_brute_force_on_few_rows(spark):
    x = np.random.default_rng(3).normal(size=(60, 8)).round(3)
    x[7] = x[8] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=100).collect()
    for q in range(0, 60, 10):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == [i for i in np.lexsort((range(60), d)) if i != q]


def test_token_search_is_linear_and_finds_what_the_plain_pattern_finds():
    plain, draw = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"), random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choice(["eyJ", "a", ".", " ", "-"]) for _ in range(draw.randint(1, 14)))
        assert [m.span() for m in secret_scan.JWT.finditer(text) if m[1]] == [m.span() for m in plain.finditer(text)]
    started = time.process_time()
    assert not any(m[1] for m in secret_scan.JWT.finditer("eyJ" * 1_000_000))
    assert time.process_time() - started < 5


def test_toxicity_finds_disguised_insults():
    # The insult is an invented word.
    toxic = [f"{prose(i, 20)} you grumbalot {prose(i + 500, 20)}" for i in range(40)]
    model = toxicity.train(toxic, [prose(i + 1000, 40) for i in range(120)])
    scores = model.scores(["such a grumbalot", "g-r-u-m-b-a-l-o-t", "grumb*alot", prose(7777, 40), ""])
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.5).all()


def test_toxicity_is_learned_in_every_language_from_how_often_words_occur():
    # Two made-up languages; each has word beginnings that clean texts use too, but seldom.
    def written(seed: int, letters: str, start: str, often: float) -> str:
        draw = random.Random(seed)
        word = lambda: "".join(draw.choice(letters) for _ in range(draw.randint(2, 8)))
        return " ".join((start if draw.random() < often else "") + word() for _ in range(150))
    kinds = [("abcdefghij", "fadge"), ("klmnoprstu", "ronksu")]
    make = lambda first, n, often: [written(first + i, *kinds[i % 2], often) for i in range(n)]
    model = toxicity.train(make(0, 80, 0.06), make(1000, 400, 0.001))
    bad, good = model.scores(make(5000, 100, 0.06)), model.scores(make(6000, 100, 0.001))
    assert (bad[::2] >= 0.5).mean() >= 0.9 and (bad[1::2] >= 0.5).mean() >= 0.9 and (good < 0.5).mean() >= 0.95


def test_toxicity_table_equals_the_plain_kernel():
    def plain(word: str) -> dict[tuple, float]:
        codes, found = [0, *toxicity.letters(word)], {}
        for places in itertools.combinations(range(len(codes)), 4):
            if places[3] - places[0] < toxicity.SPAN and max(np.diff(places)) <= 4:
                key = tuple(codes[i] for i in places)
                found[key] = found.get(key, 0.0) + toxicity.DECAY ** (places[3] - places[0] + 1)
        return found
    table = np.zeros(toxicity.LETTERS ** 4, np.float32)
    for (a, b, c, d), weight in plain("grumbalot").items():
        table[((a * 32 + b) * 32 + c) * 32 + d] = weight
    for word in ("grumbalot", "grumb*alot", "grum", "harmless", "ab"):
        want = sum(w * plain("grumbalot").get(k, 0.0) for k, w in plain(word).items())
        _, number, owner = toxicity.flattened([word])
        got = toxicity.ToxicityModel(table).word_values([word])[0] * toxicity.norms(number, len(owner))
        assert got[0] == pytest.approx(want, rel=1e-4)


def test_quality_holds_on_unseen_labels():
    good, bad = [prose(i, 50) for i in range(200)], [prose(i, 25).upper().replace(" ", "!! ") for i in range(200)]
    content = np.array([quality.content_view(x) for x in good + bad])
    page = np.array([quality.page_view("s", None, len(x)) for x in good + bad])
    truth = np.repeat([1, 0], 200)
    labels = np.where(np.arange(400) % 2 == 0, truth, -1)
    found = quality.co_train(content, page, labels).score(content, page) >= 0.5
    assert (found == truth)[labels < 0].mean() > 0.95


def test_empty_tables_give_empty_results(spark, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (exact_dedup.exact_copies(empty), near_dedup.near_copies(empty), repeated_passages.remove_repeats(empty), bin_packing.pack_documents(empty),
                  secret_scan.scan_secrets(empty), piece_codec.encode_documents(empty, model), quality.score_quality(empty, labels),
                  toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels))):
        assert found.count() == 0


def test_hashing_alone_finds_the_nearest_of_thousands(spark, monkeypatch):
    search, compared_all = vector_search._search, []
    monkeypatch.setattr(vector_search, "_search", lambda k, everything: compared_all.append(everything) or search(k, everything))
    x = np.random.default_rng(11).normal(size=(3000, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest_neighbours(rows, F.col("vec_id") % 100 == 0).collect()}
    want = {(q, int(i)) for q in range(0, 3000, 100) for i in np.argsort(((x - x[q]) ** 2).sum(axis=1), kind="stable")[1:11]}
    assert compared_all == [False]
    assert len(found) == 300 and len(found & want) >= 0.9 * len(want)
