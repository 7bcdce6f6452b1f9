"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.documents import prose, table


def test_texts_stay_when_no_language_is_known(spark):
    rng = random.Random(2)
    docs = table(spark, [prose(rng, 60), "é", None, "", "12 34 !?"])
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
