"""SparkSession setup and the size limits used to choose between execution strategies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A size limit that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows from one group (a user, a cell of points, a graph) processed by a single task.
MAX_GROUP_ROWS = ConfigLimit("spark.oddspend.maxGroupRows", 400_000)
# Maximum stored size of a broadcast table; larger tables use a salted join.
MAX_BROADCAST_BYTES = ConfigLimit("spark.oddspend.maxBroadcastBytes", 10 << 20)
# Approximate maximum number of values collected per quantile in each scan.
QUANTILE_VALUES = ConfigLimit("spark.oddspend.quantileValues", 50_000)
# Target points per cell in the neighbor search, and the number of child cells per split.
CELL_POINTS = ConfigLimit("spark.oddspend.cellPoints", 65_536)
CELL_FANOUT = ConfigLimit("spark.oddspend.cellFanout", 256)
# Maximum tasks per stage, regardless of input size.
MAX_STAGE_TASKS = ConfigLimit("spark.oddspend.maxStageTasks", 50_000)
# Number of hash buckets in a new keyed table; 0 means one per core.
TABLE_PARTS = ConfigLimit("spark.oddspend.tableParts", 0)
# Maximum distinct headers in a landing folder; exceeding it suggests that the files have no header row.
MAX_FILE_HEADERS = ConfigLimit("spark.oddspend.maxFileHeaders", 100)
# Maximum nodes in a forest that is broadcast for scoring.
MAX_FOREST_NODES = ConfigLimit("spark.oddspend.maxForestNodes", 2_000_000)


# Performance tuning for jobs with many short stages. These settings do not affect results.
_DEFAULT_SPARK_CONF = {
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default cache holds, and per-session class loaders compile each twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregation zeroes at least one memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
}


def build_session(
    app_name: str = "oddspend", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs require no specific configuration, so any existing session also works."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
