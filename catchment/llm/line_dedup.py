"""Deduplicate repeated sequences of lines across a corpus, such as navigation, licences and quoted pages.

Line windows are compared only by their 128-bit hashes. First occurrences are found with a partial aggregate and joined
back with a salted join, so a window shared by most documents does not cause skew. Texts are shuffled once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.rows import row_key, join_derived_fields
from catchment.llm.words import WHITESPACE
from catchment.plans.joins import lookup_join
from catchment.plans.scratch import materialize


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate windows of consecutive lines from `text`, keeping the first by `doc_id` and line number.

    Adds `n_lines`, `n_removed` and `removed_spans` (merged line number ranges). Lines are split on line feeds
    and trimmed before comparison. Windows skip blank lines, which are removed only if they fall inside a removed
    window. Duplicates are detected in the original input and are not re-evaluated after removal.

    Text with too few lines is unchanged, null stays null with zero lines, and text with every line removed
    becomes empty. Null ids sort last. Rows with the same id and text count as one document and get the same result.
    """
    windows = materialize(_hash_line_windows(docs, window))
    position = F.struct("key", "start")
    repeated_digests = (
        windows.groupBy("digest")
        .agg(F.min(position).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = lookup_join(windows, repeated_digests, "digest", small=False).filter(
        position != F.col("first")
    )
    return join_derived_fields(
        docs,
        row_key(),
        _merge_window_spans(duplicates),
        lambda joined: _cut(joined["spans"]),
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per line window, with its document `key`, `digest`, and `start` and `stop` line numbers."""

    def trim_and_number(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(WHITESPACE.decode())).alias("line"),
            line_number.alias("number"),
        )

    def hash_window(first_line: Column, index: Column) -> Column:
        window_lines = [F.col("lines")[index + offset] for offset in range(window)]
        digest = F.unhex(
            F.md5(F.concat_ws("\n", *(entry["line"] for entry in window_lines)))
        )
        stop = window_lines[-1]["number"] + 1
        return F.struct(
            digest.alias("digest"),
            first_line["number"].alias("start"),
            stop.alias("stop"),
        )

    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), trim_and_number),
        lambda entry: entry["line"] != "",
    )
    first_lines = F.slice(
        "lines", 1, F.greatest(F.size("lines") - (window - 1), F.lit(0))
    )
    doc_lines = docs.select(row_key().alias("key"), non_blank_lines.alias("lines"))
    return doc_lines.select("key", F.inline(F.transform(first_lines, hash_window)))


def _merge_window_spans(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into an array of `spans` for each `key`."""
    endpoints = windows.groupBy("key").agg(
        *(
            F.sort_array(F.collect_set(name)).alias(f"{name}s")
            for name in ("start", "stop")
        )
    )
    merged = endpoints.selectExpr(
        "key",
        "filter(starts, (line, i) -> coalesce(get(stops, i - 1) < line, true)) AS start",
        "filter(stops, (line, i) -> coalesce(line < get(starts, i + 1), true)) AS stop",
    )
    return merged.select("key", F.arrays_zip("start", "stop").alias("spans"))


def _cut(spans: Column) -> Column:
    spans = F.coalesce(spans, F.array())

    def remove_spans(lines: Column) -> Column:
        def slice_lines(start: Column, stop: Column) -> Column:
            line_slice = F.transform(
                F.sequence(start, stop - 1), lambda line_number: lines[line_number]
            )
            return F.when(start < stop, line_slice).otherwise(F.array())

        retained_segments = F.zip_with(
            F.array_prepend(spans["stop"], 0),
            F.array_append(spans["start"], F.size(lines)),
            slice_lines,
        )
        num_removed = F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
        )
        return F.struct(
            F.when(F.size(spans) > 0, F.array_join(F.flatten(retained_segments), "\n"))
            .otherwise(F.col("text"))
            .alias("text"),
            F.size(lines).cast("bigint").alias("n_lines"),
            num_removed.cast("bigint").alias("n_removed"),
            spans.alias("removed_spans"),
        )

    # Bind the lines to a lambda argument so the text is split once; Spark might re-evaluate a plain column per line.
    return F.transform(
        F.array(F.coalesce(F.split("text", "\n"), F.array())), remove_spans
    )[0]
