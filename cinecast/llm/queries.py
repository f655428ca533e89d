"""Corpus jobs over whole tables: each takes the session and the folder holding the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecast.llm import (
    filter_audit,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    mixing,
    nearest,
    packing,
    phrase_mining,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
)
from cinecast.llm.columns import send_few_texts_at_once, utf8_bytes
from cinecast.session import Workspace
from cinecast.sources.tables import streamed_table, table_path


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts per basic kind and the place of every span."""
    work = Workspace.fresh(spark, "secret_findings")
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = secret_scan.secret_spans(docs, work.path("ledger"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs proven per language."""
    work = Workspace.fresh(spark, "quality_verdicts")
    docs = read(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    measured = work.save(quality_rules.with_measures(docs).drop("text"), "measures")
    cutoffs = quality_rules.safe_cutoffs(measured, read(spark, sf_dir, "labels"), "lang")
    return quality_rules.with_verdict(measured, cutoffs, "lang").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def held_out(remainder: int, folds: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == remainder


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.filter(~held_out(1, 3)).select("text", "lang"))
    return language_id.with_language(docs.drop("lang"), model).select(
        "doc_id",
        held_out(1, 3).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    work = Workspace.fresh(spark, "document_quality")
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    measured = work.save(quality_model.with_measures(docs), "measures")
    labels = read(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality_model.fit(measured.filter(~held_out(2, 4)).join(labels, "doc_id"))
    return measured.select(
        "doc_id",
        held_out(2, 4).alias("held_out"),
        quality_model.quality_score("measures", model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


SEQUENCE_TOKENS = 4096


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    work = Workspace.fresh(spark, "packed_documents")
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS)
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.with_sequences(
        work.save(narrow, "pieces"), SEQUENCE_TOKENS, ["doc_id", "piece"]
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of equal row count that keep equal texts together."""
    work = Workspace.fresh(spark, "document_shards")
    text = F.col("text")
    docs = read(spark, sf_dir, "documents").select(
        "doc_id",
        (utf8_bytes(text) + 1).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text, F.length(text))).alias("_same_text"),
    )
    return sharding.with_shards(docs, "_same_text", ["doc_id"], 16, work).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def described(docs: DataFrame) -> DataFrame:
    """Documents with their number of ``tokens`` and a ``topic``."""
    send_few_texts_at_once(docs)
    about = mixing.keyword_topic(F.col("text"))
    return (
        docs.withColumn("_about", about)
        .withColumns({"tokens": F.col("_about.tokens"), "topic": F.col("_about.topic")})
        .drop("_about")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling probability and draw of every document, for flatter source, language and topic shares."""
    work = Workspace.fresh(spark, "mixed_documents")
    docs = described(read(spark, sf_dir, "documents").select("doc_id", "source", "lang", "text"))
    narrow = work.save(docs.drop("text"), "described")
    return mixing.with_sample(narrow, {"topic": {}, "lang": {}, "source": {}}, work)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one, by inner product."""
    work = Workspace.fresh(spark, "nearest_embeddings")
    return nearest.nearest(read(spark, sf_dir, "embeddings"), "vec_id % 20 = 0", 20, work)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    work = Workspace.fresh(spark, "similar_documents")
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return jaccard_join.similar_groups(docs, jaccard_join.Similarity(words=3, least=90), work)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in every document, with their wording differences."""
    return licenses.license_findings(read(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document, how many of them earlier documents hold, and a hash of the rest."""
    work = Workspace.fresh(spark, "deduplicated_lines")
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    kept = line_dedup.kept_lines(F.col("text"), F.col("keep"))
    return line_dedup.with_line_bitmaps(docs, work).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256")
    )


def filter_audit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from each source, alone and in every order."""
    work = Workspace.fresh(spark, "filter_audit")
    stream = filter_audit.document_stream(spark, streamed_table(sf_dir, "documents"))
    n = read(spark, sf_dir, "documents").count()
    counts = filter_audit.failure_counts(stream, n, read(spark, sf_dir, "labels"), work)
    return filter_audit.order_report(counts)


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    work = Workspace.fresh(spark, "collocations")
    phrases = phrase_mining.frequent_phrases(read(spark, sf_dir, "documents").select("lang", "text"), work)
    return phrase_mining.collocations(phrases)
