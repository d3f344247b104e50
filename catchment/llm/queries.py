"""Predefined queries that run each operator with its production settings on a directory of tables.

For operators with large output, the query returns digests that can be compared across runs. Files are written to a
new subdirectory of the session's `spark.checkpoint.dir`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.llm import bpe
from catchment.llm.decontamination import decontaminate
from catchment.llm.line_dedup import remove_repeated_lines
from catchment.llm.pieces import read_tokenizer
from catchment.llm.quality import fit_quality, with_statistics
from catchment.llm.sharding import record_size, write_shards
from catchment.llm.simhash import near_duplicate_classes
from catchment.llm.substring_dedup import remove_repeated_passages
from catchment.llm.tables import is_held_out, read_documents, read_table
from catchment.llm.token_files import read_token_files, write_token_files
from catchment.llm.toxicity import fit_toxicity
from catchment.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_rules,
    create_rule_table,
)
from catchment.plans.scratch import materialize, new_output_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Manually curated rules, as (verdict, host, path).
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and return each text with its total and removed line counts."""
    return remove_repeated_lines(_read_texts(spark, sf_dir), window=3).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the curated rules, falling back to rules mined from labelled pages.

    Labels are joined on page id. Toxic or low-quality pages serve as examples to block.
    """
    pages_df = read_table(spark, sf_dir, "pages").select("page_id", "url")
    should_block = F.expr("toxic = 1 OR quality = 0")
    verdicts_df = read_table(spark, sf_dir, "labels").select(
        F.col("doc_id").alias("page_id"),
        F.when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict"),
    )
    mined_rules = mine_rules(pages_df.join(verdicts_df.distinct(), "page_id"))
    return classify_urls(
        pages_df, create_rule_table(spark, URL_RULES), mined_rules
    ).drop("url")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    output_path = new_output_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, sf_dir),
        output_path,
        read_tokenizer(BYTE_TOKENIZER),
        end_id=0,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = near_duplicate_classes(
        _read_texts(spark, sf_dir), shingle=4, distance=4
    )
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the isolation forest."""
    stats_df = materialize(with_statistics(_read_texts(spark, sf_dir)).drop("text"))
    scored_df = fit_quality(stats_df, read_table(spark, sf_dir, "labels")).judge(
        stats_df
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word windows and a digest of the remaining text."""
    deduped_df = remove_repeated_passages(_read_texts(spark, sf_dir), length=35)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("text"), "kept")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of `held_out` documents."""
    docs = _read_texts(spark, sf_dir)
    scored_df = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    ).score(docs)
    num_passages = F.size("toxic_spans").alias("n_passages")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", num_passages
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.encode(
        _read_texts(spark, sf_dir), read_tokenizer(WORD_TOKENIZER), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " "), "ids"),
        _sha256(F.col("decoded"), "decoded"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, matching on word 10-grams or whole shorter items."""
    return decontaminate(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark"), length=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.array_join("item_ids", ","), "items"),
        "contaminated",
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to 40 shards in random order, read them back, and return each one's shard and slot.

    `law` names the sharding strategy, here equal row counts. This strategy does not define where a row would move
    if a shard were added, so `grown_shard` is null.
    """
    return write_shards(
        read_table(spark, sf_dir, "documents"),
        new_output_path(spark, "shards"),
        shards=40,
    ).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_documents(spark, sf_dir).select("doc_id", "text")


def _sha256(text: Column, name: str) -> Column:
    return F.sha2(text, 256).alias(f"{name}_sha256")
