"""Queries that apply the corpus operators, with production settings, to the tables in a data directory."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm import html_extraction, packing, quality_rules
from scorewatch.llm.decontamination import decontaminate
from scorewatch.llm.frames import new_scratch_path
from scorewatch.llm.jaccard_join import JaccardJoin
from scorewatch.llm.language_id import LanguageModel
from scorewatch.llm.line_dedup import dedup_lines
from scorewatch.llm.passage_dedup import dedup_passages
from scorewatch.llm.sharding import write_shards
from scorewatch.llm.suffix_dedup import remove_repeats

SHARDS = 16


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def reference_sql(query_name: str) -> str:
    """Return a query's reference implementation in DuckDB SQL, which is not designed to scale."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text()


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages whose markup identifies the article."""
    pages = read(spark, data_dir, "pages")
    extracted = html_extraction.extract(
        pages, html_extraction.fit(html_extraction.label_by_landmarks(pages))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules."""
    evaluated = quality_rules.evaluate_rules(_read_texts(spark, data_dir))
    return evaluated.select(
        "doc_id", *quality_rules.BASE_SIGNALS, "base_failed", "kept"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduplicated = dedup_lines(_read_texts(spark, data_dir))
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier passages from each document and report their offsets."""
    return dedup_passages(_read_texts(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of at least 400 bytes, and hash the remaining content."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return JaccardJoin().classes(_read_texts(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark item, and hash the matching item ids."""
    return decontaminate(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the pieces of each tokenised document to positions in 1024-token sequences."""
    return packing.pack(_read_texts(spark, data_dir), with_ids=False)


def shard_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into 16 shards in the new directory ``out_dir`` and return a manifest of the output."""
    sharded = write_shards(
        read(spark, data_dir, "documents"),
        out_dir or new_scratch_path(spark, "shards"),
        SHARDS,
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
