"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenise raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the reference tables. All
stages except the last preserve their input columns. Handling of nulls, duplicate rows and empty tables is defined
by each stage's operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.llm import bpe
from catchment.llm.decontamination import decontaminate
from catchment.llm.line_dedup import remove_repeated_lines
from catchment.llm.pieces import read_tokenizer
from catchment.llm.queries import WORD_TOKENIZER
from catchment.llm.simhash import drop_near_duplicates
from catchment.llm.tables import is_held_out, read_documents, read_table
from catchment.llm.toxicity import fit_toxicity
from catchment.plans.scratch import materialize
from catchment.session import eager_shuffle_cleanup, session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags. Null and empty texts are kept."""
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return (
        model.score(_with_original_row(docs))
        .filter("predicted = 0")
        .select("original.*")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows, update `n_chars`, and drop documents that lose all their words."""
    deduped = remove_repeated_lines(_with_original_row(docs), window=3).filter(
        r"n_removed = 0 OR text RLIKE '\\S'"
    )
    updated = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped.select(
        F.when(F.col("n_removed") > 0, updated)
        .otherwise(F.col("original"))
        .alias("row")
    ).select("row.*")


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, since they may also contain its answer. Null texts are kept."""
    annotated = decontaminate(
        _with_original_row(docs), read_table(spark, sf_dir, "benchmark"), length=10
    )
    return annotated.filter("NOT contaminated").select("original.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, and add a hash of the decoded text for round-trip checks."""
    encoded = bpe.encode(docs, read_tokenizer(WORD_TOKENIZER), round_trip=True)
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(summary_cols).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("decontamination", drop_contaminated),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with eager_shuffle_cleanup(spark):
            docs = materialize(result, replacing=docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.tables).write.parquet(args.output)


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus the full row as a struct, so operator outputs cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


if __name__ == "__main__":
    main()
