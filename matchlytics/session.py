"""SparkSession creation and default configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of the settings in this module affect results. These two can only be set at session startup.
STARTUP_SETTINGS = {
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache can retain for the next one.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults, applied only when neither the cluster nor the caller has set a value.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "matchlytics", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``settings`` or ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    apply_defaults(spark, {**PREFERRED_SETTINGS, **get_local_settings(spark)})
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Use one shuffle partition per core in local mode, since the default 200 would each keep a state store."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the ``defaults`` that are not explicitly set on the session and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
