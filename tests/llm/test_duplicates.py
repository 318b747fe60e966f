import math
import random

import pytest

from closebooks.llm import near_dedup, suffix_dedup
from closebooks.llm.components import connected
from closebooks.llm.decontaminate import words_of
from closebooks.llm.loser_tree import common_prefix, merge
from invented import prose


def plain_repeats(texts):
    """Bytes removed from each text, by remembering every 100-byte string."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            s = data[i:i + 100]
            if s in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(s)
        out[doc_id] = (len(data), sum(gone), sum(1 for r in bytes(gone).split(b"\0") if r),
                       bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeated_text_equals_plain_search(documents):
    docs = documents.dropDuplicates(["doc_id"]).filter("doc_id is not null")
    expected = plain_repeats({r.doc_id: r.text for r in docs.collect()})
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in suffix_dedup.remove_repeats(docs).collect()}
    assert found == expected
    assert found[2][1] == found[2][0] and found[12][1] > 0


@pytest.mark.parametrize("often", [2, 10, 1000])
def test_shared_passages_are_split_with_the_same_result(spark, monkeypatch, often):
    rng = random.Random(5)
    passage, line = prose(7, 60), prose(8, 22)
    texts = {}
    for i in range(90):
        parts = [prose(100 + i, rng.randint(1, 30))]
        if i % 3:
            cut = rng.choice([0, 0, 3, 50])
            parts += [rng.choice(["", "by A ", "by B "]) + passage[cut:], prose(300 + i % 7, 9)]
        if i % 4 == 0:
            parts += [line, line]
        texts[i * 7 - 50] = " ".join(parts)
    texts[1000], texts[1001] = passage, passage
    monkeypatch.setattr(suffix_dedup, "OFTEN", often)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert (len(suffix_dedup.frequent_anchors(docs)) > 0) == (often < 1000)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in suffix_dedup.remove_repeats(docs).collect()}
    assert found == plain_repeats(texts)


def test_rows_with_one_id_are_one_document(documents, no_documents):
    found = suffix_dedup.remove_repeats(documents)
    assert found.count() == documents.count()
    assert found.filter("doc_id is null").first().n_removed == 0
    assert suffix_dedup.remove_repeats(no_documents).count() == 0


def test_merge_gives_order_and_shared_prefixes():
    rng = random.Random(4)
    for k in (1, 2, 3, 7):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 40)))
                for _ in range(k)]
        coded = [iter([(common_prefix(r[i - 1], s) if i else 0, s, ()) for i, s in enumerate(r)])
                 for r in runs]
        merged = list(merge(coded))
        assert [s for _, s, _ in merged] == sorted(s for r in runs for s in r)
        for (_, a, _), (shared, b, _) in zip(merged, merged[1:]):
            assert shared == common_prefix(a, b)


def test_runs_survive_encoding():
    records = [(b"abcd", 1, 5, 3), (b"abce", 2, 7, 4), (b"abcd", 0, 9, 3), (b"", 3, 1, 0)]
    decoded = [(s, *p) for _, s, p in suffix_dedup.decode_run(suffix_dedup.encode_run(list(records)))]
    assert decoded == sorted(records)


def plain_classes(texts, similarity=0.8):
    """Least id linked to each text through pairs of like shingle sets."""
    sets = {}
    for i, t in texts.items():
        w = words_of(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                    least[i] = min(least[i], least[j])
    return least


def test_near_duplicates_equal_all_pairs(documents, no_documents):
    texts = {r.doc_id: r.text for r in documents.filter("doc_id is not null").collect()}
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents).collect()}
    assert found == plain_classes(texts)
    assert found[3] == 1 and found[5] == 5
    kept = near_dedup.keep_first(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {*found.values(), None}
    assert kept.count() == len(set(found.values())) + 1
    assert near_dedup.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("parts", [1, 40])
def test_common_shingles_are_counted_over_all_texts(spark, monkeypatch, parts):
    rows = [(i, f"own{i} a b c d e" + " f" * (i % 40 == 0) + " g" * (i % 200 == 1)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 10)
    found, weights = near_dedup.common_shingles(docs)
    shares = {"a b c d e": 1, "b c d e f": 10 / 400}
    expected = {int(near_dedup.shingles(words_of(s))[0]): max(0.5, -math.log(n) / math.log(100))
                for s, n in shares.items()}
    assert dict(zip(found.tolist(), weights.tolist())) == pytest.approx(expected)


def test_split_components_stay_whole(spark, monkeypatch):
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(60):
        words = list(base)
        words[3 * i] = f"new{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 1500)
    assert {r.class_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


@pytest.mark.parametrize("hubs", [1, 8])
def test_copies_meet_their_original_across_blocks(spark, monkeypatch, hubs):
    base = [f"w{i}" for i in range(600)]
    rows = [(20, " ".join(base))]
    for i in range(12):
        words = list(base)
        for j in range(10):
            words[5 * i + 60 * j] = f"new{i}_{j}"
        rows.append((i if i < 6 else 30 + i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    copies = {r.doc_id: r.text for r in docs.collect() if r.doc_id != 20}
    assert plain_classes(copies) == {i: i for i in copies}
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 1500)
    monkeypatch.setattr(near_dedup, "HUBS", hubs)
    assert {r.class_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_texts_outside_the_largest_class_meet_across_blocks(spark, monkeypatch):
    rng = random.Random(8)
    base, texts = [f"w{i}" for i in range(300)], {}
    for i in range(60):
        words = list(base if i % 3 else texts[i - 2].split() if i else base)
        for at in rng.sample(range(300), 5):
            words[at] = f"new{i}_{at}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    whole = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 1500)
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == whole
    assert 1 < len(set(whole.values())) < 60


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(0, 30)] + [(50, 40), (41, 50), (60, 60)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {41: 40, 50: 40}
