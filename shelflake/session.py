"""SparkSession setup. The library works with any session that has adaptive execution enabled."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# HTML pages are large, so the default 10,000-row batch would use much of a Python worker's memory.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# These settings control how work is distributed across tasks and never affect results.
_TUNING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HTML and JSON compress about 20x, so even kilobyte-scale inputs justify their own task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# For steps that sort a task's entire input, such as aggregations over strings or structs. Spark
# sizes tasks by compressed bytes, but records take over 10x as much space during a sort.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster size come from ``spark-submit``."""
    settings = {**_STARTUP_SETTINGS, **(overrides or {})}
    return apply_tuning_defaults(
        SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's performance defaults without overriding user settings."""
    settings = dict(_TUNING_SETTINGS)
    if is_local(spark):
        settings[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    for key, value in get_unset_settings(spark, settings).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
