"""SparkSession setup and connector package resolution for the CLI."""

import pyspark
from pyspark.sql import SparkSession

from gaugelake.config import Settings

# Compatible Delta Lake release for each Spark major.minor version.
DELTA_RELEASES = {"4.1": "4.1.0"}
SCALA_VERSION = "2.13"

DELTA_CONF = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each column's call site costs a dozen JVM calls, repeated in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_connector_packages(
    settings: Settings,
    spark_version: str = pyspark.__version__,
    uses_topic: bool = True,
) -> list[str]:
    """Return Maven coordinates for `spark-submit --packages`. Parquet-only setups need none.

    `spark_extra_packages` overrides the list, for Spark builds that need different versions.
    """
    if settings.spark_extra_packages:
        return settings.spark_extra_packages.split(",")
    packages = []
    if uses_topic and not settings.topic_folder:
        packages.append(
            f"org.apache.spark:spark-sql-kafka-0-10_{SCALA_VERSION}:{spark_version}"
        )
    if settings.table_format == "delta":
        major_minor = ".".join(spark_version.split(".")[:2])
        if major_minor not in DELTA_RELEASES:
            raise ValueError(
                f"no Delta Lake release is known for Spark {spark_version}"
            )
        packages.append(
            f"io.delta:delta-spark_{SCALA_VERSION}:{DELTA_RELEASES[major_minor]}"
        )
    return packages


def build_session_conf(settings: Settings, uses_topic: bool = True) -> dict[str, str]:
    """Build the Spark configuration for `settings`, including connector packages.

    Under `spark-submit` the JVM is already running, so packages must be passed with `--packages`.
    """
    conf = SESSION_CONF | (DELTA_CONF if settings.table_format == "delta" else {})
    if packages := get_connector_packages(settings, uses_topic=uses_topic):
        conf["spark.jars.packages"] = ",".join(packages)
    return conf


def build_session(
    job_name: str, settings: Settings, uses_topic: bool = True
) -> SparkSession:
    """Get or create a job's session. Master, memory and shuffle partitions are left to `spark-submit`."""
    conf = build_session_conf(settings, uses_topic)
    return (
        SparkSession.builder.appName(f"gaugelake-{job_name}")
        .config(map=conf)
        .getOrCreate()
    )
