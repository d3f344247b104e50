"""Filter URLs using a curated allow/block list and association rules mined from labelled URLs.

FP-growth finds the itemsets of URL tokens associated with a verdict. Each rule is indexed by its rarest token,
so a URL is checked only against candidate rules. Everything runs in the JVM.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.llm.rows import row_key, join_derived_fields
from catchment.plans.joins import lookup_join
from catchment.plans.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first `://`.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"\p{L}+|\p{N}+"


def url_host() -> Column:
    """Return the host of `url` with ASCII letters lowercased, or an empty string if `url` is null or has no `://`."""
    return F.translate(_url_part(1), ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """Return the path of `url`, excluding the query and fragment."""
    return _url_part(2)


def url_tokens() -> Column:
    """Return the distinct lowercase words and numbers in `url`, formatted as `host:shop`, `path:en` or `query:page`."""

    def extract_tokens(group: int, part: str) -> Column:
        matches = F.regexp_extract_all(
            F.lower(_url_part(group)), F.lit(_TOKEN_PATTERN), 0
        )
        return F.transform(matches, lambda token: F.concat(F.lit(f"{part}:"), token))

    return F.array_distinct(
        F.concat(
            extract_tokens(1, "host"),
            extract_tokens(2, "path"),
            extract_tokens(3, "query"),
        )
    )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of hand-written (verdict, host, path) rules."""
    entries = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_entries = entries.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_entries))


def mine_rules(
    labelled_df: DataFrame,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.8,
    tree_tokens: int = 10,
) -> DataFrame:
    """Mine and materialize `tokens` -> `verdict` rules with their `confidence`, `support` and index token `anchor`.

    `labelled_df` has `url` and `verdict`. Verdicts other than allow or block are ignored, and duplicate rows are all
    counted. A rule can have any number of tokens, and must hold for at least a `min_support` fraction of the rows
    and at least `min_count` rows. It is pruned if removing one token gives equal or higher confidence.

    FP-growth enumerates every token subset of a frequent URL, so it only handles URLs with up to `tree_tokens`
    frequent tokens. Itemsets in longer URLs are counted level-wise. The result does not depend on `tree_tokens`.
    """
    examples = materialize(
        labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
            F.monotonically_increasing_id().alias("example"),
            url_tokens().alias("tokens"),
            "verdict",
        )
    )
    num_examples = max(examples.count(), 1)
    min_freq = max(min_count, ceil(min_support * num_examples), 1)
    baskets = materialize(
        _build_baskets(examples, min_freq, tree_tokens), replacing=examples
    )
    fp_itemsets = _mine_short_basket_itemsets(baskets, min_freq)
    levels = list(_mine_long_basket_itemsets(baskets, min_freq))
    itemsets = materialize(_merge_itemsets(fp_itemsets, levels), replacing=baskets)
    majority_count = F.greatest(ALLOW, BLOCK)
    impure_itemsets = itemsets.filter(majority_count < F.col("seen"))
    candidates = _flag_useful_itemsets(itemsets, impure_itemsets).filter("is_useful")
    rules = candidates.select(
        "tokens",
        F.when(F.col(BLOCK) > F.col(ALLOW), BLOCK).otherwise(ALLOW).alias("verdict"),
        (majority_count / F.col("seen")).alias("confidence"),
        (majority_count / num_examples).alias("support"),
    )
    return materialize(
        _prune_and_index_rules(
            rules.filter(F.col("confidence") >= min_confidence), itemsets
        )
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` to rows of `page_id` and `url`.

    A listed rule (`verdict`, `host`, `path`) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest match sets the verdict and is reported as `rule`. Otherwise the verdict comes from the
    highest-confidence `mine_rules` rule whose tokens all occur in the URL; that rule is reported in either case.
    Ties resolve to block. Unmatched URLs, including nulls, are allowed. Listed rules containing a null are ignored.
    """
    key = row_key("page_id", "url")
    urls = pages.select(key.alias("key"), "url")
    matches = _match_listed_rules(urls, listed_rules).unionByName(
        _match_mined_rules(urls, mined_rules), allowMissingColumns=True
    )
    best_matches = matches.groupBy("key").agg(
        F.max("listed").alias("listed"), F.max("mined").alias("mined")
    )

    def build_result(best_match: Column) -> Column:
        return F.struct(
            url_host().alias("host"),
            url_path().alias("path"),
            best_match["listed"]["name"].alias("rule"),
            F.coalesce(
                best_match["listed"]["verdict"],
                best_match["mined"]["verdict"],
                F.lit(ALLOW),
            ).alias("verdict"),
            best_match["mined"]["name"].alias("mined_rule"),
            best_match["mined"]["confidence"].alias("confidence"),
        )

    return join_derived_fields(pages, key, best_matches, build_result)


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _build_baskets(examples: DataFrame, min_freq: int, tree_tokens: int) -> DataFrame:
    """Build a basket per example with its `verdict`, its frequent tokens (`present`) and an `is_long` flag."""
    exploded_df = examples.select(
        "example", "verdict", F.explode("tokens").alias("token")
    )
    frequent_tokens = materialize(
        exploded_df.groupBy("token")
        .count()
        .filter(F.col("count") >= min_freq)
        .select("token")
    )
    filtered_df = lookup_join(exploded_df, frequent_tokens, "token", "left_semi")
    baskets = filtered_df.groupBy("example", "verdict").agg(
        F.sort_array(F.collect_list("token")).alias("present")
    )
    return baskets.select(
        "verdict", "present", (F.size("present") > tree_tokens).alias("is_long")
    )


def _mine_short_basket_itemsets(baskets: DataFrame, min_freq: int) -> DataFrame:
    """Run FP-growth on the short baskets and return frequent `tokens` with total (`seen`), allow and block counts."""
    short_baskets = baskets.filter("NOT is_long").select(
        F.array_append("present", F.col("verdict")).alias("items")
    )
    model = FPGrowth(
        itemsCol="items",
        minSupport=min(1.0, (min_freq - 0.5) / max(short_baskets.count(), 1)),
    ).fit(short_baskets)

    def count_verdict(verdict: str) -> Column:
        return F.max(
            F.when(F.array_contains("items", verdict), F.col("freq")).otherwise(0)
        ).alias(verdict)

    itemsets = model.freqItemsets.withColumn(
        "tokens", F.array_sort(F.array_except("items", F.lit([ALLOW, BLOCK])))
    )
    grouped = itemsets.filter(F.size("tokens") > 0).groupBy("tokens")
    counts = grouped.agg(
        F.max("freq").alias("seen"), count_verdict(ALLOW), count_verdict(BLOCK)
    )
    return materialize(counts.filter(F.greatest(ALLOW, BLOCK) >= min_freq))


def _mine_long_basket_itemsets(
    baskets: DataFrame, min_freq: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size that occur in a long basket, counted across all baskets.

    `is_extended` is false if an itemset is redundant or has 100% confidence, since no superset can then be a rule.
    """
    if baskets.filter("is_long").isEmpty():
        return
    count_exprs = (
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    occurrences = materialize(baskets.groupBy("present", "is_long").agg(*count_exprs))
    occurrences = occurrences.withColumn("tokens", F.array().cast("array<string>"))
    prev_level = None
    extension_tokens = F.expr(
        "filter(present, token -> forall(tokens, taken -> taken < token))"
    )
    sum_exprs = [F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)]
    while True:
        occurrences = occurrences.withColumn("token", F.explode(extension_tokens))
        occurrences = occurrences.withColumn(
            "tokens", F.array_append("tokens", F.col("token"))
        ).drop("token")
        counts = occurrences.groupBy("tokens").agg(
            *sum_exprs, F.max("is_long").alias("is_long")
        )
        frequent_itemsets = counts.filter(
            F.col("is_long") & (F.greatest(ALLOW, BLOCK) >= min_freq)
        )
        level = frequent_itemsets.select(
            "tokens", (F.col(ALLOW) + F.col(BLOCK)).alias("seen"), ALLOW, BLOCK
        )
        level = (
            level.withColumn("is_useful", F.lit(True))
            if prev_level is None
            else _flag_useful_itemsets(level, prev_level)
        )
        is_extended = F.col("is_useful") & (F.least(ALLOW, BLOCK) > 0)
        level = materialize(
            level.withColumn("is_extended", is_extended).drop("is_useful")
        )
        yield level
        prev_level = level.filter("is_extended")
        if prev_level.isEmpty():
            return
        occurrences = lookup_join(
            occurrences, prev_level.select("tokens"), "tokens", "left_semi"
        )


def _merge_itemsets(fp_itemsets: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Merge and deduplicate the FP-growth and level-wise itemsets, with counts covering all baskets.

    Level-wise counts take precedence. An FP-growth itemset is also dropped if the level-wise search pruned one of its
    prefixes, as it cannot be a rule. The remaining ones occur in no long basket, so their counts are complete.
    """
    if not levels:
        return fp_itemsets
    levelwise_itemsets = reduce(DataFrame.unionByName, levels)
    prefixes = fp_itemsets.selectExpr(
        "tokens",
        "explode(transform(tokens, (token, i) -> slice(tokens, 1, i + 1))) AS start",
    )
    matched_prefixes = prefixes.join(
        levelwise_itemsets.selectExpr("tokens AS start", "is_extended"), "start"
    )
    superseded_df = matched_prefixes.filter("start = tokens OR NOT is_extended").select(
        "tokens"
    )
    return fp_itemsets.join(superseded_df, "tokens", "left_anti").unionByName(
        levelwise_itemsets.drop("is_extended")
    )


def _flag_useful_itemsets(itemsets: DataFrame, subsets: DataFrame) -> DataFrame:
    """Set `is_useful` if an itemset has one token, or removing any token gives a more frequent itemset in `subsets`.

    A token that filters out no rows adds no confidence to the itemset or any of its supersets.
    """
    subset_counts = subsets.selectExpr("tokens AS others", "seen AS seen_without")
    return (
        itemsets.withColumn(
            "others",
            F.expr("explode(transform(tokens, token -> array_remove(tokens, token)))"),
        )
        .join(subset_counts, "others", "left")
        .groupBy(*itemsets.columns)
        .agg(F.expr("size(tokens) IN (1, count_if(seen < seen_without)) AS is_useful"))
    )


def _prune_and_index_rules(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    token_counts = itemsets.filter("size(tokens) = 1").selectExpr(
        "tokens[0] AS token", "seen"
    )
    parent_rules = rules.selectExpr(
        "tokens AS others", "verdict", "confidence AS without_token"
    )
    return (
        rules.withColumn("token", F.explode("tokens"))
        .withColumn("others", F.array_remove("tokens", F.col("token")))
        .join(parent_rules, ["others", "verdict"], "left")
        .join(token_counts, "token")
        .groupBy(*rules.columns)
        .agg(
            F.min_by("token", F.struct("seen", "token")).alias("anchor"),
            F.max("without_token").alias("rival"),
        )
        .filter("rival IS NULL OR rival < confidence")
        .drop("rival")
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return one row per URL and matching listed rule, using an equi-join on the host's domain suffixes."""
    domain = F.translate("host", ascii_uppercase, ascii_lowercase)
    rules = listed_rules.select(
        "verdict", domain.alias("domain"), F.col("path").alias("prefix")
    ).dropna()
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    url_parts = urls.select(
        "key", F.split(url_host(), r"\.").alias("labels"), url_path().alias("path")
    )
    domains = f"transform(sequence(1, least(size(labels), {max_depth})), n -> array_join(slice(labels, -n, n), '.'))"
    candidates = lookup_join(
        url_parts.selectExpr("key", "path", f"explode({domains}) AS domain"),
        rules,
        "domain",
    )
    matches = candidates.filter("startswith(path, prefix)").withColumn(
        "name", F.concat("domain", "prefix")
    )
    return matches.selectExpr(
        "key", "struct(length(name) AS length, verdict, name) AS listed"
    )


def _match_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return one row per URL and matching mined rule, using each rule's index token as the join key."""
    exploded_df = urls.select("key", url_tokens().alias("present")).withColumn(
        "anchor", F.explode_outer("present")
    )
    matches = lookup_join(exploded_df, mined_rules, "anchor").filter(
        "forall(tokens, token -> array_contains(present, token))"
    )
    return matches.selectExpr(
        "key",
        "struct(confidence, verdict, support, array_join(tokens, ' ') AS name) AS mined",
    )
