import random

import pytest
from pyspark.sql import functions as F

from closebooks.llm import decontaminate, jobs, language, quality
from invented import prose


def test_contamination_equals_plain_windows(spark, documents, no_documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    long = decontaminate.words_of(texts[1])
    items = [(1, " ".join(w.decode() for w in long[40:60])), (2, "A"), (3, None), (4, "..."),
             (5, " ".join(w.decode() for w in long[52:75])), (None, "yellow, market bridge"),
             (7, prose(99, 30))]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for name, text in items:
        w = decontaminate.words_of(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(name)
    for found in (decontaminate.contamination(documents, table),):
        for r in found.collect():
            w, hit, names = decontaminate.words_of(texts[r.doc_id]), set(), set()
            for n in {len(k) for k in windows}:
                for k in range(len(w) - n + 1):
                    if tuple(w[k:k + n]) in windows:
                        hit |= set(range(k, k + n))
                        names |= windows[tuple(w[k:k + n])]
            assert (r.n_words, r.n_hit) == (len(w), len(hit))
            assert r["items"] == sorted(str(n) for n in names if n is not None)
    clean = decontaminate.decontaminate(documents, table)
    assert clean.columns == documents.columns
    assert decontaminate.contamination(clean, table).filter("n_hit > 0").count() == 0
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert 8 not in kept and kept[5] is None and kept[12] == texts[12]
    assert decontaminate.contamination(documents, table.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate.contamination(no_documents, table).count() == 0


def test_items_are_searched_in_blocks(spark, documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    items = spark.createDataFrame([(i, prose(i, 30)) for i in range(5)] + [(9, texts[4])],
                                  "item_id long, text string")
    assert len(decontaminate.item_blocks(items, 40)) > 3
    blocks = decontaminate.item_blocks(items, 40)
    [(hit, names)] = decontaminate._search([texts[4]], blocks, 10)
    assert hit.all() and "9" in names


def test_languages_are_told_apart(spark, no_documents):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "tz"]}
    rows = []
    for i in range(80):
        lang = ("aa", "bb")[i % 2]
        text = " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))
        rows.append((i, text, lang if i < 60 else None))
    rows += [(100, None, "aa"), (101, "", "bb"), (102, "123 !!", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.learn_profiles(docs)).collect()}
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] for i in range(80))
    assert all(0 < found[i].score <= 1 for i in range(80))
    assert {found[i].lang_pred for i in (100, 101, 102)} == {"und"}
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.learn_profiles(no_documents) == {}


def test_quality_on_held_out_texts(spark, documents):
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! "))
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(3, None)],
                                   "doc_id long, quality int")
    model = quality.train(docs, labels)
    found = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(120, 200))
    odd = quality.score(documents, model)
    assert odd.filter((F.col("score") >= 0) & (F.col("score") <= 1)).count() == documents.count()
    assert quality.keep_good(documents, model).columns == documents.columns
    same = quality.train(docs, labels.limit(0))
    assert quality.score(docs, same).select("score").distinct().count() == 1


@pytest.mark.parametrize("job, truth, least", [
    (jobs.document_languages, "lang = lang_pred", 0.97),
    (jobs.document_quality, "quality = predicted", 0.95)])
def test_held_out_accuracy(spark, sf001, job, truth, least):
    known = jobs.read(spark, sf001, "documents").select("doc_id", "lang").join(
        jobs.read(spark, sf001, "labels"), "doc_id", "left")
    found = job(spark, sf001).filter("held_out").join(known, "doc_id")
    right = found.agg(F.avg(F.expr(truth).cast("int"))).first()[0]
    assert right >= least
