"""Spark session settings the jobs are written for.

Adaptive query execution re-plans joins and shuffle partitions from runtime sizes
(turning a join with a small side into a broadcast, splitting skewed partitions and
coalescing tiny ones).  ANSI mode makes casts and arithmetic fail on overflow instead
of producing nulls.  Timestamps are handled in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starmart", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (plus ``extra``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended(spark: SparkSession) -> None:
    """Set the runtime-changeable recommended settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.ui."):
            continue
        try:
            spark.conf.set(key, value)
        except Exception:
            pass
