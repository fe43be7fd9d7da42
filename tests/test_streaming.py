"""Stream jobs over a small change log, including redeliveries, late rows and restarts."""

import datetime
import os

from trinet.operators.changes import closes_per_add, edge_changes, triangle_closures
from trinet.streaming import events, history

SCHEMA = (
    "event_id BIGINT, graph_id STRING, src STRING, dst STRING, op STRING, "
    "event_time TIMESTAMP, arrival_time TIMESTAMP"
)
T0 = datetime.datetime(2026, 11, 1, 10, 0, 0)
GLOB = "*.parquet"


def at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


# (event_id, graph, src, dst, op, event minute, arrival minute)
EVENTS = [
    (1, "g", "a", "b", "add", 0, 0),
    (2, "g", "b", "c", "add", 1, 1),
    (3, "g", "c", "a", "add", 2, 2),        # closes abc
    (3, "g", "c", "a", "add", 2, 5),        # redelivery
    (4, "g", "a", "b", "remove", 10, 10),
    (5, "g", "b", "a", "add", 20, 20),      # closes abc again
    (6, "g", "a", "b", "add", 21, 21),      # already present: closes nothing
    (7, "g", "c", "d", "add", 30, 200),     # arrives late (more than two hours)
    (8, "g", "d", "a", "add", 25, 26),
    (9, "g", "x", "x", "add", 26, 26),      # loop: changes nothing
    (10, "g", None, "a", "add", 27, 27),    # invalid
    (11, "g", "a", "e", "upsert", 28, 28),  # invalid
    (12, "h", "a", "b", "add", 5, 5),
]


def events_df(spark, rows=EVENTS):
    data = [(e, g, s, d, op, at(t), at(a)) for e, g, s, d, op, t, a in rows]
    return spark.createDataFrame(data, SCHEMA)


def write_events(spark, folder, rows):
    events_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_replay_operators(spark):
    changes = edge_changes(events_df(spark))
    closures = sorted((r.a + r.b + r.c, r.event_id) for r in triangle_closures(changes).collect())
    # acd closes when c-d arrives at minute 30 (a-c and d-a present).
    assert closures == [("abc", 3), ("abc", 5), ("acd", 7)]
    per_add = {r.event_id: r.closed for r in closes_per_add(changes).collect()}
    assert per_add == {1: 0, 2: 0, 3: 1, 5: 1, 7: 1, 8: 0, 12: 0}


def test_stream_jobs_and_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "events")
    out = os.path.join(scratch_dir, "state")
    write_events(spark, src, EVENTS[:5])
    first = events.stream_current_edges(spark, src, out=out, glob=GLOB)
    assert sorted((r.u, r.v) for r in first.collect()) == [("a", "c"), ("b", "c")]
    # More changes arrive; the same checkpoint resumes after the first batch.
    write_events(spark, src, EVENTS[5:])
    second = events.stream_current_edges(spark, src, out=out, glob=GLOB)
    assert sorted((r.graph_id, r.u, r.v) for r in second.collect()) == [
        ("g", "a", "b"), ("g", "a", "c"), ("g", "a", "d"), ("g", "b", "c"), ("g", "c", "d"), ("h", "a", "b"),
    ]
    added = {(r.u, r.v): r.added_at for r in second.where("graph_id = 'g'").collect()}
    assert added[("a", "b")] == at(21)

    ingested = events.stream_edge_events_ingest(spark, src, out=os.path.join(scratch_dir, "ingest"), glob=GLOB)
    assert sorted(r.event_id for r in ingested.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 12]
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "ingest", "quarantine")).collect()
    assert sorted(r.event_id for r in quarantine) == [10, 11]

    late = events.stream_late_events(spark, src, out=os.path.join(scratch_dir, "late"), glob=GLOB)
    assert [(r.event_id, r.lateness_seconds) for r in late.collect()] == [(7, 170 * 60)]

    tris = events.stream_triangles_current(spark, src, out=os.path.join(scratch_dir, "tri"), glob=GLOB)
    assert sorted((r.graph_id, r.a + r.b + r.c) for r in tris.collect()) == [("g", "abc"), ("g", "acd")]

    hourly = events.stream_triangle_counts_hourly(spark, src, out=os.path.join(scratch_dir, "hourly"), glob=GLOB)
    # The late c-d change is dropped, so acd never closes.
    assert [(r.graph_id, r.window_start, r.closings) for r in hourly.collect()] == [
        ("g", datetime.datetime(2026, 11, 1, 10, 0), 2)
    ]


def test_table_stored_as_a_folder_of_parts(spark, scratch_dir):
    for rows in (EVENTS[:5], EVENTS[5:]):
        write_events(spark, os.path.join(scratch_dir, "edge_events.parquet"), rows)
    assert events.stream_current_edges(spark, scratch_dir).count() == 6


def test_edge_state_restarts_after_its_snapshot(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "state")
    write_events(spark, src, EVENTS[:5])
    events.stream_triangles_current(spark, src, out=out, glob=GLOB)
    # Stopped between the snapshot's commit and the stream's own.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(out, "_checkpoint", "commits", name))
    write_events(spark, src, EVENTS[5:])
    again = events.stream_triangles_current(spark, src, out=out, glob=GLOB)
    assert sorted(r.a + r.b + r.c for r in again.collect()) == ["abc", "acd"]


def test_hourly_counts_appear_once_over_several_runs(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "hours")

    def closings():
        hours = events.stream_triangle_counts_hourly(spark, src, out=out, glob=GLOB)
        return sorted((r.window_start, r.closings) for r in hours.collect())

    write_events(spark, src, EVENTS[:5])
    assert closings() == [(at(0), 1)]
    assert closings() == [(at(0), 1)]
    later = [(20, "g", "b", "d", "add", 300, 300), (21, "g", "a", "b", "add", 301, 301), (22, "g", "d", "c", "add", 302, 302)]
    write_events(spark, src, later)
    assert closings() == [(at(0), 1), (at(300), 2)]
    assert closings() == [(at(0), 1), (at(300), 2)]


def test_edge_history_corrects_touched_edges_after_a_restart(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "history")

    def run():
        found = history.stream_edge_history(spark, src, out, GLOB).collect()
        return {tuple(r) for r in found if r.u == "a" and r.v == "b" and r.graph_id == "g"}, found

    write_events(spark, src, [(1, "g", "a", "b", "add", 0, 0), (2, "g", "b", "a", "add", 5, 5), (3, "h", "a", "b", "add", 1, 1),
                              (4, "g", "a", "b", "remove", 9, 9), (4, "g", "a", "b", "remove", 9, 9), (5, "g", "c", "a", "add", 3, 3)])
    assert run()[0] == {("g", "a", "b", at(0), at(9))}
    # A late remove turns the second add, which had no effect, into the start of a period.
    write_events(spark, src, [(6, "g", "a", "b", "remove", 2, 30), (7, "g", "a", "c", "remove", 3, 31)])
    periods, found = run()
    assert periods == {("g", "a", "b", at(0), at(2)), ("g", "a", "b", at(5), at(9))}
    assert len(found) == 3  # the period of a and c had no length
    newest = spark.read.parquet(f"{out}/history").where("batch > 0").select("graph_id", "u", "v").distinct().collect()
    assert sorted(map(tuple, newest)) == [("g", "a", "b"), ("g", "a", "c")]
    df = spark.createDataFrame(found)
    assert {tuple(r) for r in history.edges_at(df, at(3)).collect()} == {("h", "a", "b")}
    assert {tuple(r) for r in history.edges_at(df, at(5)).collect()} == {("h", "a", "b"), ("g", "a", "b")}
    assert run()[0] == periods  # nothing new arrived
