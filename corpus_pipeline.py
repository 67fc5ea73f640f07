"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve the input schema; a stage that modifies ``text`` also updates ``n_chars``. Each stage handles empty input,
nulls in any column, duplicate rows and arbitrary column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.decontamination import decontaminate
from scorewatch.llm.frames import new_scratch_path
from scorewatch.llm.jaccard_join import JaccardJoin
from scorewatch.llm.line_dedup import dedup_lines
from scorewatch.llm.packing import pack
from scorewatch.llm.quality_rules import filter_by_rules
from scorewatch.llm.queries import read


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the row in ``original`` so operators cannot overwrite its columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("original")
    )


def _unwrap_documents(wrapped_df: DataFrame) -> DataFrame:
    row = F.col("original").withField("text", F.col("text"))
    schema = wrapped_df.schema["original"].dataType
    if "n_chars" in schema.names:
        row = row.withField(
            "n_chars", F.length("text").cast(schema["n_chars"].dataType)
        )
    return wrapped_df.select(row.alias("row")).select("row.*")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return filter_by_rules(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that this leaves blank."""
    became_blank = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"(?U)\S")
    return _unwrap_documents(dedup_lines(_wrap_documents(docs)).filter(~became_blank))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each cluster of exact or near duplicates. Documents with no words are all kept."""
    return JaccardJoin().keep_first_of_each_class(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the ``benchmark`` table, and drop documents that consist mostly of them."""
    return _unwrap_documents(
        decontaminate(_wrap_documents(docs), read(spark, sf_dir, "benchmark")).filter(
            "NOT dropped"
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return chunks of token ids with their positions in packed sequences. A null text yields a single end token."""
    return pack(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to ``out_dir/NAME`` and read back."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    df = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{out_dir}/{name}")
        df = spark.read.parquet(f"{out_dir}/{name}")
    return df
