"""Near duplicates, repeated passages and benchmark passages against brute-force versions."""

import re

import numpy as np
from pyspark.sql import functions as F

from ridgeline.llm import near_duplicates
from ridgeline.llm.decontamination import drop_contaminated, find_passages
from ridgeline.llm.near_duplicates import _thinned, drop_near_duplicates, near_duplicate_groups, shingle_sets
from ridgeline.llm.repeats import remove_repeats, repeated_spans, repeated_suffixes

_UPPER = {c: c + 32 for c in range(65, 91)}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_UPPER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_all_pairs(docs, texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicate_groups(docs.select(F.col("doc_id").alias("id"), "text")).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_edited_copies_in_a_crowded_bucket_are_not_all_compared(spark):
    # invented texts: copies of one text with few or many words changed, some of which share their changes
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(150)]

    def edited(n, name):
        words = list(base)
        for i in rng.choice(150, n, replace=False):
            words[i] = f"{name}x{i}"
        return words

    texts = {i: edited(1, i) for i in range(60)} | {i: edited(7, i) for i in range(60, 100)}
    texts |= {i + 40: texts[i][:-1] + ["end"] for i in range(60, 70)}
    texts = {i: " ".join(t) for i, t in texts.items()}
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    assert len(set(group.values())) > 10
    assert {r.id: r.component for r in near_duplicate_groups(docs, crowd=8).collect()} == group

    sets_ = shingle_sets(docs).cache()
    rows = docs.select(F.lit(1).alias("band"), "id", F.lit(1).alias("weight"), F.when(F.col("id") < 60, 0).otherwise(F.col("id")).alias("component"))
    left, pairs = _thinned(rows, sets_.select("id", F.size("shingles").alias("n")), sets_, 75, 8)
    compared = {(r.a, r.b) for r in pairs.collect()}
    stay = {r.id for r in left.collect()}
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert all((a, b) in compared or {a, b} <= stay or max(a, b) < 60 for a, b in similar)
    assert len(compared) < 100 and len([i for i in stay if i >= 60]) < 10


def test_a_large_group_is_not_compared_with_copies_just_beyond_reach(spark, monkeypatch):
    # invented texts: copies of one text with one changed word, and others with so many that they are linked with nothing
    base = [f"w{i}" for i in range(150)]

    def edited(places, name):
        return " ".join(f"{name}x{i}" if i in places else w for i, w in enumerate(base))

    texts = {0: " ".join(base), 1: " ".join(base[:142])} | {i: edited({i}, i) for i in range(2, 102)}
    texts |= {i: edited({1, *range(i % 20 + 10, 150, 33)[:4]}, i) for i in range(102, 142)}
    compared = []
    bound = near_duplicates._may_be_similar
    monkeypatch.setattr(near_duplicates, "_may_be_similar", lambda pairs, *rest: compared.append(pairs.count()) or bound(pairs, *rest))
    got = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "id long, text string"))
    assert {r.id: r.component for r in got.collect()} == {i: 0 if i < 102 else i for i in texts}
    assert sum(compared) < 10 * len(texts)


def test_one_document_of_each_group_stays(docs, no_docs):
    repeated = docs.union(docs.where("doc_id = 1"))
    kept = drop_near_duplicates(repeated)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 8, 9, 10, 11, 12]
    assert drop_near_duplicates(no_docs).count() == 0
    dotted = docs.withColumnRenamed("kind", "a.b`c")
    assert drop_near_duplicates(dotted).columns == dotted.columns


def test_suffixes_with_common_prefixes_of_the_least_length():
    rng = np.random.default_rng(1)
    for _ in range(20):
        x = np.append(rng.integers(0, 3, 60), 99)
        windows = [tuple(x[i : i + 4]) for i in range(len(x) - 3)]
        assert repeated_suffixes(x, 4).tolist() == [i for i, w in enumerate(windows) if windows.count(w) > 1]


def test_repeats_are_removed_everywhere(docs, texts, no_docs):
    seen, spans = {}, []
    for i, t in texts.items():
        data = (t or "").encode()
        for k in range(len(data) - 399):
            seen.setdefault(data[k : k + 400], []).append((i, k))
    gone = {i: set() for i in texts}
    for places in seen.values():
        for i, k in places if len(places) > 1 else ():
            gone[i].update(range(k, k + 400))
    want = {i: bytes(b for k, b in enumerate((t or "").encode()) if k not in gone[i]) for i, t in texts.items()}
    assert any(gone.values())
    got = remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    assert {r.doc_id: sum(s.end - s.start for s in r.removed) for r in got} == {i: len(g) for i, g in gone.items()}
    assert remove_repeats(no_docs).count() == 0


def test_frequent_anchors_give_the_same_spans(docs):
    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"), "text").where("text is not null")

    def covered(spans):
        return {r.doc_id: {k for s in r.spans for k in range(s.start, s.end)} for r in spans.collect()}

    assert covered(repeated_spans(keyed, group_limit=1)) == covered(repeated_spans(keyed))


def test_repeats_in_documents_without_an_id_are_removed(spark):
    # invented texts that share only the passage
    part = lambda name, n: "".join(f"{name}{i}{name} " for i in range(n))
    passage = part("shared", 60)
    rows = [(None, part("a", 90) + passage + part("b", 90)), (1, part("c", 90) + passage + part("d", 90)), (None, part("e", 200))]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # the blank before the passage is common to both as well
    assert sorted((bytes(r.kept).decode(), r.doc_id) for r in got) == sorted((t.replace(" " + passage, ""), i) for i, t in rows)


def test_passages_are_found_and_their_documents_dropped(spark, docs, texts, no_docs):
    passage = " ".join(texts[10].split()[500:540])
    changed = " ".join(texts[10].split()[900:960] + ["other"])
    items = spark.createDataFrame([(1, passage.upper().replace("É", "é")), (2, changed), (3, "not in any of these documents at all"), (4, None), (5, "short")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_passages(docs, items).collect()}
    assert set(got) == {(10, 1), (10, 2)}
    exact = got[10, 1]
    assert exact.similarity == 1.0 and texts[10][exact.start : exact.end] == passage
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == sorted(set(texts) - {10})
    assert find_passages(no_docs, items).count() == 0 and find_passages(docs, items.where("false")).count() == 0


def test_passages_in_capitals_are_found(spark):
    # invented text; capitals of "ß" are two letters
    passage = "größe läßt être über niño çà señal straße élan où müde öl naïve façade fuß"
    text = "İ é before " + passage.upper() + " after"
    got = find_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(7, passage)], "item_id long, text string")).collect()
    assert [(r.item_id, r.similarity, text[r.start : r.end]) for r in got] == [(7, 1.0, passage.upper())]


def test_documents_shorter_than_the_passage_are_compared_whole(spark):
    words = [f"w{i}" for i in range(59)]
    cut = {1: words[:-1], 2: words[1:], 3: words[:46], 4: words[:45], 5: words[:4], 6: words}
    docs = spark.createDataFrame([(i, " " + " ".join(w) + "\n") for i, w in cut.items()], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    got = {r.doc_id: (r.similarity, r.start, r.end) for r in find_passages(docs, items).collect()}
    # 59 words have 55 shingles; 46 words have 42 of them, and 45 words 41, which is too few
    assert got == {i: (n / 55, 1, 1 + len(" ".join(cut[i]))) for i, n in {1: 54, 2: 54, 3: 42, 6: 55}.items()}
    assert [r.doc_id for r in drop_contaminated(docs, items).orderBy("doc_id").collect()] == [4, 5]
