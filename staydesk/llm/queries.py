"""Corpus jobs over the table ``documents``: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staydesk.llm import alignment, contamination, fingerprints, language_model, languages, near_duplicates, packing, pieces, quality_rules, repeated_bytes, repeated_words
from staydesk.llm.slices import slice_count


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, with their likeness."""
    return fingerprints.with_next_edit(_documents(spark, sf_dir), _partitions(spark))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the component of near duplicates that it belongs to."""
    return near_duplicates.near_duplicates(_documents(spark, sf_dir))


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's bytes after strings of 400 bytes that repeat are removed, as a digest."""
    docs = _documents(spark, sf_dir)
    cut = repeated_bytes.remove_repeats(docs, slice_count(docs))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words after windows of 20 words that occur earlier are removed, as a digest."""
    docs = _documents(spark, sf_dir)
    cut = repeated_words.remove_repeats(docs, slice_count(docs))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(repeated_words.single_spaced("text").cast("binary"), 256).alias("kept_sha256"))


def _byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1024 tokens."""
    return packing.pack(_documents(spark, sf_dir), _byte_bpe())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; held_out marks the rest."""
    docs = _documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = languages.fit(docs.where(~held_out), languages.read_pieces(_piece_model()))
    return languages.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _documents(spark, sf_dir)
    judged = quality_rules.judge(docs.select("doc_id", "text"), quality_rules.references(docs))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"
    )


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text again."""
    return pieces.encode(_documents(spark, sf_dir).select("doc_id", "text"), _piece_model()).drop("text")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of unigram pieces of every document."""
    return pieces.count_pieces(_documents(spark, sf_dir).select("doc_id", "lang", "source", "text"), _piece_model()).drop("text")


def document_perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's perplexity under a model of those labelled good and harmless, and the verdict."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1 AND toxic = 0")
    return language_model.classify(_documents(spark, sf_dir), labels, _byte_bpe())


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its words that stand in a benchmark passage, and a digest of the items they come from."""
    found = contamination.find_items(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    items = F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens under two vocabularies, how they group and overlap, and how usual their pairs are."""
    return alignment.align(_documents(spark, sf_dir), _byte_bpe(), _piece_model())
