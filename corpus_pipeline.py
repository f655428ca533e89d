"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps, with the same
columns; the last returns the packed pieces. ``run`` writes every stage's result as Parquet in
the shared folder and reads it back, so a lost executor costs at most the stage at hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecast.llm import jaccard_join, language_id, mixing, packing, secret_scan
from cinecast.llm.queries import SEQUENCE_TOKENS, described, read, tokenizer_file
from cinecast.operators.joins import broadcast_if_small
from cinecast.session import Workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; ``lang`` becomes the predicted language.

    Where no document has a label to learn from, all others stay, as ``und``."""
    model = language_id.fit(docs.select("text", "lang"))
    return (
        language_id.with_language(docs, model)
        .filter(language_id.has_letter(F.col("text")))
        .withColumn("lang", F.col("lang_pred"))
        .select(*COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Ids may be missing or repeat, so rows are told apart by a number of their own. It is written
    with them, as it would change if they were computed again."""
    work = Workspace.fresh(spark, "drop_near_copies")
    docs = work.save(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = jaccard_join.similar_groups(docs, jaccard_join.Similarity(words=5, least=80), work, "_row")
    members = work.save(groups.join(docs.select("_row", "doc_id"), "_row"), "members_by_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first["_row"].alias("kept"), F.count(F.lit(1)).alias("rows"))
    kept = work.save(kept.filter("rows > 1").drop("rows"), "kept")
    copies = members.join(broadcast_if_small(kept), "component_id").filter("_row <> kept")
    copies = work.save(copies.select("_row"), "copies")
    return docs.join(broadcast_if_small(copies), "_row", "left_anti").select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential in the texts by the name of its kind."""
    work = Workspace.fresh(spark, "mask_secrets")
    masked = secret_scan.masked(F.col("text"), F.col("secrets"))
    return (
        secret_scan.secret_spans(docs, work.path("ledger"))
        .withColumn("text", masked)
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        .select(*COLUMNS)
    )


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents for flatter shares of topics, languages and sources."""
    work = Workspace.fresh(spark, "sample_mix")
    targets = {"topic": {}, "lang": {}, "source": {}}
    return mixing.with_sample(described(docs), targets, work).filter("sampled").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece with its sequence and its place there.

    Pieces are told apart by a number written with them, as ids may be missing or repeat."""
    work = Workspace.fresh(spark, "pack_sequences")
    pieces = packing.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS)
    pieces = work.save(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    places = packing.with_sequences(pieces.select("_row", "length"), SEQUENCE_TOKENS, ["_row"])
    places = work.save(places.drop("length"), "places")
    return pieces.join(broadcast_if_small(places), "_row").drop("_row")


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", sample_mix),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    work = Workspace.fresh(spark, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage_{number}")
    return docs
