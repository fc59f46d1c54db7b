"""The corpus pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import os

import corpus_pipeline
from martflow.llm.byte_pairs import BytePairCodec

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts, languages=None):
    return spark.createDataFrame([(i, t, (languages or {}).get(i), "made", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def test_stages_apply_to_all_that_was_kept(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        sizes.append(docs.count())
        assert name == "tokens" or docs.columns == columns
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2] > 0
    assert docs.where("not decodes_to_text or n_tokens <> size(token_ids)").count() == 0


def test_corpus_without_languages_stays_whole(spark):
    docs = _documents(spark, ["some words", "weitere Worte", None])
    assert STAGES["language"](spark, docs, "").count() == 3


def test_one_of_near_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = _documents(spark, [text, text, text + " more", "something else entirely", None, ""])
    assert sorted(r["doc_id"] for r in STAGES["near_copies"](spark, docs, "").collect()) == [0, 3, 4]


def test_tokens_are_those_of_the_codec(spark):
    texts = ["It's 3 o'clock.", "", None, "é 🎉 " * 50]
    rows = STAGES["tokens"](spark, _documents(spark, texts), "").orderBy("doc_id").collect()
    codec = BytePairCodec.from_file()
    assert [r["token_ids"] for r in rows] == [codec.encode(t or "") for t in texts]
    assert all(r["decodes_to_text"] for r in rows)
