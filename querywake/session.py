"""Spark session helpers: recommended settings and job descriptions."""

import logging
import time
import uuid
import warnings
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

# Above this many shuffle partitions, Spark by default records only average block sizes, which hides skew.
_ACCURATE_MAP_STATUS_PARTITIONS = 2000

# Results do not depend on any of these; they only affect performance and how timestamps are displayed.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle later in the plan.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Record accurate sizes for skewed shuffle blocks, regardless of the partition count.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The default INT96 timestamps have no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "querywake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    The master, the resources and ``spark.checkpoint.dir`` are left to ``spark-submit``.
    """
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def copy_to_new_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return a batch or streaming DataFrame in a new session with the same config, overridden by ``settings``."""
    source_session = df.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    new_session = source_session.newSession()
    for key, value in (source_session.conf.getAll | dict(settings)).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{source_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        source_session.catalog.dropGlobalTempView(view_name)


def warn_if_skew_join_disabled(spark: SparkSession) -> None:
    """Warn if the session's settings would send all rows of a skewed join key to a single task."""
    required_flags = [
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ]
    missing_settings = [
        key for key in required_flags if spark.conf.get(key).lower() != "true"
    ]
    skew_factor_key = "spark.shuffle.accurateBlockSkewedFactor"
    sizes_are_averaged = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        > _ACCURATE_MAP_STATUS_PARTITIONS
    )
    if sizes_are_averaged and float(spark.conf.get(skew_factor_key, "0")) <= 0:
        missing_settings.append(skew_factor_key)
    if missing_settings:
        recommendation = ", ".join(
            f"{key}={RECOMMENDED_SETTINGS[key]}" for key in missing_settings
        )
        warnings.warn(
            f"Hot join keys will not be split unless the session is started with {recommendation}",
            stacklevel=3,
        )


@contextmanager
def named_step(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the description of the block's Spark jobs, to identify them in event logs, and log the elapsed time."""
    sc = spark.sparkContext
    start_time = time.monotonic()
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)
    logger.info("%s took %.1f s", description, time.monotonic() - start_time)
