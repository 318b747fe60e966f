import os

import corpus_pipeline
from closebooks.llm import decontaminate, near_dedup, personal_data
from closebooks.llm.jobs import read


def test_stages_take_effect_in_turn(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    docs = first = read(spark, location, "documents").cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, location).cache()
        assert kept.columns == docs.columns
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
    assert first.count() / 2 < docs.count() < first.count()
    found = decontaminate.contamination(docs, read(spark, location, "benchmark"))
    assert found.filter("n_hit > 0").count() == 0
    assert not any(personal_data.fixed_spans(r.text) for r in docs.select("text").collect())
    classes = near_dedup.near_duplicates(first.join(docs.select("doc_id"), "doc_id"))
    assert classes.filter("doc_id != class_id").count() == 0


def test_run_packs_what_is_left(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    ids = packed.select("doc_id").distinct().count()
    assert 0 < ids < 200
    assert packed.filter("offset + length > 2048").count() == 0
