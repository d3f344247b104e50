"""Hash-based pseudorandom values that are deterministic across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_sort_key(seed: int, *key_cols: str) -> Column:
    """Return a pseudorandom bigint sort key. Rows with equal key columns get the same value."""
    # Spark inlines numeric literals in generated code but not strings, so a string seed avoids recompiling in loops.
    return F.xxhash64(F.lit(str(seed)), *key_cols)


def uniform(seed: int, *key_cols: str) -> Column:
    """Return a value uniformly distributed over the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_sort_key(seed, *key_cols), 12) + 0.5) / 2.0**52
