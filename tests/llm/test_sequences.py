"""Packing, training order, archives, fingerprints and quality: exact round trips and held-out accuracy."""

import hashlib
import itertools
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridgeline.llm.fingerprints import compare_versions, differing, fingerprints, subtract
from ridgeline.llm.packing import hilbert_keys, pack_documents
from ridgeline.llm.quality import drop_low_quality
from ridgeline.llm.tokens import default_tokenizer, token_ids
from ridgeline.llm.training_order import permute, read_training_order, write_training_order
from ridgeline.llm.warc import read_warc, write_warc


def test_ids_equal_those_of_the_tokenizer_file():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    for text in ("I'll go,  then_x 12ab3.\n\n ok", "½ ² naïve – 日本 \x1c x", "", "<|endoftext|> " * 3, "a" * 3000):
        assert token_ids(text, default_tokenizer()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_curve_visits_neighbours():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    order = points[np.argsort(hilbert_keys(points, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_pieces_cover_every_token_once(docs, texts, no_docs):
    rows = pack_documents(docs, default_tokenizer(), length=64).toPandas()
    for i, own in rows.sort_values("start").groupby("doc_id"):
        assert b"".join(own.ids) == token_ids(texts[i], default_tokenizer()).astype("<u4").tobytes()
    used = rows.sort_values("offset").groupby("sequence_id")
    assert set(rows.doc_id) == set(texts) and (used.length.sum() < 64).sum() <= 1
    assert all((g.offset.to_numpy() == g.length.cumsum().to_numpy() - g.length.to_numpy()).all() for _, g in used)
    assert pack_documents(no_docs, default_tokenizer()).count() == 0


def test_training_order_reads_back(docs, no_docs, tmp_path):
    assert all(sorted(permute(np.arange(n), n, 9)) == list(range(n)) for n in (1, 2, 3, 10, 1000))
    path = str(tmp_path / "shards")
    written = {r.slot: r.crc32 for r in write_training_order(docs, path, default_tokenizer(), length=64, shard_sequences=10).collect()}
    read = read_training_order(docs.sparkSession, path, 64, shard_sequences=10).select("slot", F.crc32("ids").alias("c")).collect()
    assert {r.slot: r.c for r in read} == written and sorted(written) == list(range(len(written)))
    later = read_training_order(docs.sparkSession, path, 64, first_slot=25, shard_sequences=10).collect()
    assert sorted(r.slot for r in later) == list(range(25, len(written)))
    assert write_training_order(no_docs, str(tmp_path / "none"), default_tokenizer()).count() == 0


def test_archives_read_back(spark, tmp_path):
    html = {1: "x" * 200, 2: "x" * 200, 3: "small", 4: "small", 5: None, 6: "é" * (9 << 20), 7: "x" * 200}
    pages = spark.createDataFrame([(i, "http://e.example/\n", h) for i, h in html.items()], "page_id long, url string, html string")
    write_warc(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert set(got) == set(html) and all(r.valid for r in got.values())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1, 7: 1}
    for i, r in got.items():
        data = (html[i] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())


def test_segments_of_a_page_share_a_file(spark, tmp_path):
    html = {1: "small", 2: "é" * (9 << 20), 3: "x" * (9 << 20)}
    pages = spark.createDataFrame(list(html.items()), "page_id long, html string").selectExpr("page_id", "null as url", "html").coalesce(1)
    write_warc(pages, str(tmp_path / "warc"), pages_per_file=1)
    assert len(list((tmp_path / "warc").glob("part-*"))) == 3
    got = read_warc(spark, str(tmp_path / "warc")).collect()
    assert {r.page_id: r.payload_bytes for r in got if r.valid} == {i: len(h.encode()) for i, h in html.items()}


def test_differing_paragraphs_are_recovered_with_their_side(spark):
    rng = random.Random(5)
    rows = []
    for i in range(20):
        values = [rng.getrandbits(62) for _ in range(2 ** (i % 10))]
        rows.append((i, values, values[i % 3 :] + [rng.getrandbits(62) for _ in range(i)]))
    rows += [(20, [], []), (21, [7], [7]), (22, [], [-7, 8])]
    got = differing(spark.createDataFrame(rows, "pair long, a array<long>, b array<long>"), first_size=8).collect()
    assert {r.pair: {tuple(x) for x in r.differing} for r in got} == {
        i: {(d, 1) for d in set(a) - set(b)} | {(d, -1) for d in set(b) - set(a)} for i, a, b in rows}
    assert all(r.exact and r.n_differing == len(r.differing) for r in got)


def test_stored_fingerprints_tell_the_difference_without_texts(spark):
    rng = random.Random(7)
    base = [rng.getrandbits(62) for _ in range(3000)]
    fresh = lambda n: [rng.getrandbits(62) for _ in range(n)]
    rows = [(0, base, base[::-1]), (1, base, base[1:] + fresh(1)), (2, [], []), (3, [], None), (4, base[:4], base[2:6]), (5, base, fresh(3000)), (6, base, base[800:])]
    sets = spark.createDataFrame(rows, "row long, a array<long>, b array<long>")
    stored = fingerprints(sets, ["a", "b"]).withColumnRenamed("row", "pair")
    texts = {r.pair: r for r in stored.collect()}
    assert texts[0].a == texts[0].b and texts[2].a == texts[3].b == "0" and max(len(r.a) for r in texts.values()) < 8000
    got = {r.pair: r for r in subtract(stored).collect()}
    for i, a, b in rows[:5]:
        b = b or []
        assert got[i].exact and {tuple(x) for x in got[i].differing} == {(d, 1) for d in set(a) - set(b)} | {(d, -1) for d in set(b) - set(a)}
    assert not got[5].exact and 2000 < got[5].n_differing < 18000
    assert not got[6].exact and 250 < got[6].n_differing < 2500


def test_versions_are_compared_with_odd_rows(spark):
    # invented lines; the column names clash with those used inside
    lines = [f"line {i}\n" for i in range(60)]
    whole = "".join(lines)
    rows = [(1, whole, whole), (1, whole, whole), (2, whole, "".join(lines[30:])), (3, None, ""), (None, None, "x"), (5, whole, "other\n")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "pair long, row string, s0 string, `a.b` int")
    got = compare_versions(df, "row", ["s0"]).collect()
    assert sorted((r.pair or 0, round(r.near_s0, 6)) for r in got) == [(0, 0.0), (1, 1.0), (1, 1.0), (2, 0.5), (3, 1.0), (5, 0.0)]
    assert all((r.row_fingerprint == r.s0_fingerprint) == (r.near_s0 == 1) and r["a.b"] == 0 for r in got)
    assert compare_versions(df.where("false"), "row", ["s0"]).count() == 0


def test_low_quality_goes_and_the_rest_stays(spark):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(60)) + "."
    rows = [(i, "BUY NOW!!! $$$ " * rng.randint(5, 30) if i % 4 == 0 else good()) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 300").select(F.col("doc_id").alias("id"), (F.col("doc_id") % 4 != 0).cast("int").alias("label"))
    kept = {r.doc_id for r in drop_low_quality(docs, labels).where("doc_id >= 300").collect()}
    assert kept == {i for i in range(300, 400) if i % 4}
    assert drop_low_quality(docs, labels.where("false")).count() == 400
