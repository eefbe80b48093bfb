"""Sessions are the same for stored events and for a stream in any batches, also after a restart."""

import os

import duckdb
from compare import compare, duckdb_rows
from conftest import data_dir

from starmart.plans.sql import statement
from starmart.streaming import sessions


def split_by_time(source, folder, parts):
    os.makedirs(folder)
    for n in range(parts):
        path = f"{folder}/part-{n}.parquet"
        duckdb.sql(f"COPY (SELECT * EXCLUDE part FROM (SELECT *, ntile({parts}) OVER (ORDER BY ts) - 1 AS part FROM '{source}/events.parquet') "
                   f"WHERE part = {n}) TO '{path}'")
        os.utime(path, (1_700_000_000 + n,) * 2)  # files are read by age
    return folder


def test_batches_and_a_restart_change_nothing(spark, tmp_path):
    for source in (data_dir("sf0.001"), data_dir("odd")):
        name = os.path.basename(source)
        folder = split_by_time(source, str(tmp_path / name), 5)
        out, checkpoint = str(tmp_path / f"{name}-rows"), str(tmp_path / f"{name}-checkpoint")
        later = [f"{folder}/part-{n}.parquet" for n in (3, 4)]
        for path in later:
            os.rename(path, path + ".later")
        sessions.stream_sessions(sessions.event_stream(spark, folder, max_files=1), out, checkpoint)
        for path in later:
            os.rename(path + ".later", path)
        sessions.stream_sessions(sessions.event_stream(spark, folder, max_files=1), out, checkpoint)
        events = spark.read.parquet(folder)
        streamed = sessions.closed_sessions(spark, out).unionByName(sessions.open_sessions(spark, out, checkpoint))
        expected = duckdb_rows(source, statement("user_sessions"))[1]
        for bounds in (streamed, sessions.session_bounds(events)):
            found = [tuple(r) for r in sessions.count_events(bounds, events).collect()]
            assert not compare(found, expected)


def test_a_pause_of_exactly_half_an_hour_ends_a_session(spark):
    rows = [(1, "2024-01-01 23:50:00", 1), (1, "2024-01-02 00:20:00", 2), (1, "2024-01-02 00:49:59.999999", 2),
            (1, "2024-01-02 00:50:00", 3), (1, "2024-01-02 00:50:00", 3), (2, "2024-01-02 00:50:00", 3), (None, "2024-01-02 00:50:00", 4), (2, None, 5)]
    events = spark.createDataFrame(rows, "user_id long, ts string, event_id long").selectExpr("user_id", "cast(ts as timestamp) ts", "event_id")
    found = sessions.count_events(sessions.session_bounds(events), events).collect()
    assert sorted((r.user_id, str(r.session_start)[11:16], r.events) for r in found) == [(1, "00:20", 2), (1, "23:50", 1), (2, "00:50", 1)]
