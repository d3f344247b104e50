"""Small test corpora. All texts, insults and addresses in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.llm.batches import ddl_to_arrow_schema
from catchment.llm.tables import SCHEMAS
from catchment.plans.local import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two\tWORDS",
    "ÉTÉ été Straße İstanbul ΟΔΟΣ 漢字 😀 e\u0301 \u0301x",
    "no\u00a0break\u2003em\u0085next \u00a0 \u2028 line\x1c\x00end",
    "it's  they'll\n\n\nwe've   I'M 'd '  1234 5.6e7 a,b;c!?...  ",
    "<|endoftext|> x<|endoftext|>y <|startoftext|><|ENDOFTEXT|> <|endof",
    "a\r\nb\r\na\r\nb\r\n#*$%&|<>\n",
    "x" * 3000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "_key0",
    "_finding0",
    "_record0",
    "_bucket0",
    "start",
    "stop",
    "block",
    "first",
    "a.b",
]


def documents(
    spark: SparkSession, docs: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, docs, "doc_id bigint, text string").repartition(
        num_partitions
    )


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, quality int, toxic int")


def make_items_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "item_id bigint, text string")


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = ddl_to_arrow_schema(ddl)
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]}
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with non-uniform word frequencies and twelve words per line."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu an el in or um".split()
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def insert_toxic_words(text: str, seed: int, count: int = 4) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(count):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["grox", "Wibbler", "snargle,", "snargling"]),
        )
    return " ".join(words)


def generate_overlapping_docs(
    seed: int, count: int, fragments: Sequence[str], separators: Sequence[str]
) -> list[tuple[int, str]]:
    """Generate documents from a small pool of fragments to produce a wide variety of overlaps."""
    rng = random.Random(seed)
    return [
        (
            doc_id,
            "".join(
                rng.choice(fragments) + rng.choice(separators)
                for _ in range(rng.randrange(14))
            ),
        )
        for doc_id in range(100, 100 + count)
    ]
