"""Size thresholds for choosing between a small-data plan and its distributed counterpart.

Each threshold is a regular Spark config. They affect only the execution plan, not the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark session config with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum row count for broadcasting a narrow lookup table; larger tables are shuffled.
BROADCAST_ROWS = IntSetting("spark.catchment.broadcastRows", 1_000_000)

# Row count at which a join key or group is treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = IntSetting("spark.catchment.hotKeyRows", 500_000)

# Maximum number of centroids collected to the client process; larger sets stay in a table.
LOCAL_CENTROIDS = IntSetting("spark.catchment.localCentroids", 4096)

# Maximum number of candidate centroids per spatial tile, or per chunk of a set that is broadcast in chunks.
TILE_CANDIDATES = IntSetting("spark.catchment.tileCandidates", 250_000)

# Maximum number of rows processed in a single task or on the client once Spark has reduced the problem size.
LOCAL_ROWS = IntSetting("spark.catchment.localRows", 50_000)

# Rows per task for a high-cardinality sum, which may have nearly as many groups as rows.
SUMMED_ROWS = IntSetting("spark.catchment.summedRows", 250_000)

# Rows per bucket of a stored graph. A micro-batch reads only the buckets it affects.
BUCKET_ROWS = IntSetting("spark.catchment.bucketRows", 4_000_000)
