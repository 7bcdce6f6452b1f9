"""A corpus from raw documents to training sequences.

Each stage reads what the one before it kept. STAGES names them in order; ``run`` applies them
to the table ``documents`` and writes each result as Parquet under spark.checkpoint.dir.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staydesk.llm import languages, near_duplicates, packing, quality_rules, repeated_words
from staydesk.llm.slices import slice_count
from staydesk.session import checkpoint_dir

MIN_LANGUAGE_SCORE = 0.5


def _beside_text(docs: DataFrame) -> DataFrame:
    """The columns that a stage reads, and the whole row as a struct, so that no added column can replace one."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or stray too far from every language."""
    return quality_rules.judge(_beside_text(docs), quality_rules.references(docs)).where("kept").select("row.*")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of no known language; a missing lang is filled with the predicted one.

    Where no document has a lang, there is nothing to learn languages from; only null texts and those without a letter are dropped then.
    """
    model = languages.fit(docs, languages.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = languages.identify(_beside_text(docs), model).where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.select(*[F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier; n_chars follows the text, and documents that are left without a word go."""
    cut = repeated_words.remove_repeats(docs, slice_count(docs), [c for c in docs.columns if c != "text"])
    left = cut.where("n_removed = 0 OR n_removed < n_words")
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[own[c].alias(c) if c in own else F.col(f"rest.`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents' tokens into training sequences; returns the pieces."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
