"""User sessions from a stream of events: a session ends once 30 minutes pass without an event of its user.

The stream keeps one small row per open session in Spark's state store, however long the session is. Closed sessions are
appended to a folder of Parquet files with Spark's commit log, so a restart from the same checkpoint repeats and loses nothing.
A session's distinct events are counted afterwards from the events that its times enclose, spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import files

GAP_MINUTES = 30
#: Session windows that touch are merged, so a pause of exactly 30 minutes needs windows a microsecond shorter.
WINDOW = f"{GAP_MINUTES - 1} minutes 59 seconds 999999 microseconds"
#: How far events may come out of order between two batches. It only delays when sessions are closed.
DISORDER = "1 minute"
BOUNDS = "user_id long, session_start timestamp, session_end timestamp"


def event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Event files in ``folder`` as a stream, typed like the files already there."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def session_bounds(events: DataFrame) -> DataFrame:
    """First and last event time of every session, for stored events and streams alike. Events without user or time are left out."""
    timed = events.where("user_id is not null and ts is not null").select("user_id", F.col("ts").cast("timestamp").alias("ts"))
    return timed.withWatermark("ts", DISORDER).groupBy("user_id", F.session_window("ts", WINDOW)).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end")).drop("session_window")


def stream_sessions(events: DataFrame, out: str, checkpoint: str) -> None:
    """Follow the sessions of everything that has come in by now, then stop. Running it again with the same folders goes on."""
    query = session_bounds(events).writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def closed_sessions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(BOUNDS).parquet(out) if files.exists(spark, out) else spark.createDataFrame([], BOUNDS)


def open_sessions(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """The sessions that further events could still extend, as they stand now."""
    stores = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'sessionWindowStateStoreSaveExec'")
    operator = stores.select("operatorId").first()
    if operator is None:
        return spark.createDataFrame([], BOUNDS)
    state = spark.read.format("statestore").option("operatorId", operator[0]).load(checkpoint)
    bounds = state.select("value.user_id", F.col("value.min").alias("session_start"), F.col("value.max").alias("session_end"))
    return bounds.join(closed_sessions(spark, out), ["user_id", "session_start"], "left_anti")


def _half_hour(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(GAP_MINUTES * 60_000_000)).cast("long")


def count_events(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Add the number of distinct events to each session.

    All events of a user in one half hour of the clock belong to one session, so events find theirs by an equality join.
    """
    timed = events.where("user_id is not null and ts is not null").select("user_id", F.col("ts").cast("timestamp").alias("ts"), "event_id")
    ids = timed.select("user_id", _half_hour("ts").alias("half_hour"), "event_id").distinct()
    spans = sessions.withColumn("half_hour", F.explode(F.sequence(_half_hour("session_start"), _half_hour("session_end"))))
    return spans.join(ids, ["user_id", "half_hour"]).groupBy("user_id", "session_start", "session_end").agg(
        F.count_distinct("event_id").alias("events"))
