"""The corpus operators applied to whole tables: each function takes (spark, sf_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (benchmark_leaks, id_archive, language_id, license_scans, page_text, periodic_runs, phrases, piece_encoding,
                        quality_rules, secrets, similarity_join, token_counts, toxicity)
from sluice.session import new_location
from sluice.sources.tables import table_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents linked by three-word shingles at 90 percent: one row per document."""
    return similarity_join.jaccard_components(_table(spark, sf_dir, "documents"), shingle=3, threshold=90)


def secret_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans as text."""
    found = secrets.find_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    kinds = F.array(*[F.lit(k) for k in secrets.KINDS])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(secrets.KINDS[:3])],
                        F.sha2(text(base), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = quality_rules.judge(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")


def _model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items inside documents: one row for each document and item."""
    return benchmark_leaks.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = piece_encoding.encode_documents(_table(spark, sf_dir, "documents"), _model_path())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = token_counts.count_tokens(_table(spark, sf_dir, "documents"), _model_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four in five documents."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, sf_dir, "labels").filter(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the marked language of two in three documents."""
    docs = _table(spark, sf_dir, "documents")
    trees = language_id.train(docs.filter(_fold(3) != 1))
    return language_id.predict_language(docs, trees).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return page_text.extract_text(_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence of every document; one without takes that of a licence text in its source.

    Each source is a directory of documents, and a document without a source stands alone.
    """
    docs = _table(spark, sf_dir, "documents")
    doc_id = F.col("doc_id").cast("string")
    source = F.coalesce(F.nullif("source", F.lit("")), F.concat(F.lit("?"), doc_id))
    files = docs.select(F.concat_ws("/", source, doc_id).alias("path"), "text")
    return license_scans.scan_licenses(files, named=False).select(
        F.element_at(F.split("path", "/"), -1).cast("long").alias("doc_id"), "license", "cosine", "inherited_from")


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs, least=12)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"), "longest.period",
        F.expr("-longest.less * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def archived_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from an archive of all documents."""
    path = new_location(spark, "id-archive")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    id_archive.write_archive(_table(spark, sf_dir, "documents"), path, tokenizer, end_id=2)
    return id_archive.read_archive(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(_table(spark, sf_dir, "documents"), least=30, top=2000)
