"""Schemas and readers for the text tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `SCHEMAS`, keeping the column types and any extra columns found in its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it has too few partitions to use every core."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism)
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fixed 20% of documents whose toxicity labels are held out for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
