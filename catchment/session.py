"""SparkSession settings for iterative jobs. They only affect performance; the library works with any session."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_CODEGEN_ID_IN_CLASS_NAME_KEY = "spark.sql.codegen.useIdInClassName"

_DEFAULT_CONFIG = {
    # Iterative jobs rerun the same generated code. These settings let Spark reuse it from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    _CODEGEN_ID_IN_CLASS_NAME_KEY: "false",
    # Iterative jobs also build and re-plan many queries. The next two settings reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a SparkSession builder with the library's default config, which callers can extend."""
    return SparkSession.builder.appName("catchment").config(map=_DEFAULT_CONFIG)


def reuse_compiled_code(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let identical codegen stages of a query share a compiled class, unless the config is already set."""
    return _temporary_conf_default(spark, _CODEGEN_ID_IN_CLASS_NAME_KEY, "false")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup at the end of each query, unless the config is already set.

    By default, shuffle files remain until driver garbage collection, so they accumulate across large queries.
    """
    return _temporary_conf_default(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
