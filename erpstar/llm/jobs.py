"""One query for each operator over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpstar.llm import (bpe, decontaminate, filter_audit, katz, language, lines, packing, passages, quality, repetitions,
                         simhash, urls, webtext)
from erpstar.llm.tables import table

URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"), urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"), urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _remainder(divisor: int) -> Column:
    """Deals documents into parts by the CRC-32 of their ids as text."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, calibrated quality and verdict of every document."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    model, toxicity = quality.train_quality(documents, labels), quality.train_toxicity(documents, labels)
    return quality.quality_verdicts(documents.select("doc_id", "text"), model, toxicity).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by profiles of the documents not held out."""
    documents = table(spark, folder, "documents")
    profiles = language.learn_profiles(documents.where(_remainder(3) != 1))
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    return language.predict_language(documents.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that match an earlier line."""
    return lines.removed_lines(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document keeps without passages of earlier documents."""
    return passages.remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame([(r.verdict, r.host, r.path) for r in URL_RULES], "verdict string, host string, path string")
    return urls.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return webtext.extract_articles(table(spark, folder, "pages"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Katz score of every document, learnt from those not held out."""
    documents = table(spark, folder, "documents")
    learnt = _remainder(5) != 1
    model = katz.train_katz(documents.where(learnt))
    return katz.score_texts(documents, model, learnt).select(
        "doc_id", F.coalesce(_remainder(5) == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    ids = bpe.encode_texts(table(spark, folder, "documents"), tokenizer_path())
    return bpe.decode_ids(ids, tokenizer_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def repetition_digests(documents: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and digests of all runs and of the text without repeats."""
    found = repetitions.collapse_repetitions(documents)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    # Longest first; of equal ones the earliest, then the shortest period.
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period")))
    best = F.array_min(order)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        (-best["shortness"]).alias("length"), best["period"].alias("period"),
        F.floor(-1000 * best["shortness"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def text_filters() -> dict[str, Column]:
    """Conditions of rejected texts: A few words, B few different words, C many capitals, D symbols."""
    blanks = " \t\n\x0b\f\r"
    bare = F.btrim("text", F.lit(blanks))
    words = F.when(bare != "", F.split(bare, f"[{blanks}]+")).otherwise(F.array().cast("array<string>"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length("text"), "D": F.col("text").rlike("[#$%&*|]")}


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove per source, at each step of every order."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), F.coalesce("source", F.lit("")), text_filters(), "E",
                                      table(spark, folder, "labels"))
