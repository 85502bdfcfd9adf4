"""Streaming jobs over a made-up fetch log delivered in two parts, with a restart."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from nestlake.sources.fetch_log import LOG_SCHEMA
from nestlake.streaming import fetch_stream as fs

T0 = dt.datetime(2026, 6, 1, 0, 0)


def _line(rid, kind, res, status, fetched_min, landed_min, body=None, ms=100):
    return (rid, kind, res, f"https://api.example.invalid/v2/{kind}/{res}/", status,
            T0 + dt.timedelta(minutes=fetched_min), T0 + dt.timedelta(minutes=landed_min), ms, body)


def _made_up_log():
    # Made-up fetch log: duplicates (same response_id), a late line (landed 5 hours
    # after fetching), failures, bad bodies, and a creature fetched three times in an hour.
    doc = '{{"id": {i}, "name": "c{i}", "base_experience": {e}, "moves": [1, 2]}}'
    part1 = [
        _line(1, "creature", 1, 200, 0, 1, doc.format(i=1, e=10)),
        _line(1, "creature", 1, 200, 0, 1, doc.format(i=1, e=10)),
        _line(2, "creature", 1, 200, 20, 21, doc.format(i=1, e=11)),
        _line(3, "creature", 1, 500, 40, 41, "boom"),
        _line(4, "type", 3, 404, 50, 52),
        _line(5, "creature", 2, 200, 70, 71, '{"id": "2"}'),
        _line(6, "creature", 2, 429, 75, 76),
    ]
    part2 = [
        _line(7, "creature", 2, 200, 130, 131, doc.format(i=2, e=20)),
        _line(8, "creature", 1, 200, 10, 310, doc.format(i=1, e=99)),
        _line(9, "type", 3, 200, 200, 201, '{"id": 3, "name": "t"}'),
        _line(9, "type", 3, 200, 200, 201, '{"id": 3, "name": "t"}'),
        _line(10, "creature", 3, 200, 300, 302, ""),
    ]
    return part1, part2


def _deliver(spark, rows, dest):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(dest)


def test_windows_late_lines_and_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    part1, part2 = _made_up_log()
    run = fs.WindowedRun(source_dir=f"{root}/src/*", out_dir=f"{root}/out", checkpoint_dir=f"{root}/chk")
    _deliver(spark, part1, f"{root}/src/p1")
    fs.run_windowed(spark, "status", run)
    _deliver(spark, part2, f"{root}/src/p2")
    watermark = fs.run_windowed(spark, "status", run)
    windows = fs.close_windows(spark, "status", run, watermark)
    got = {(r["window_start"], r["kind"], r["status"]): r["n"] for r in windows.collect()}
    def h(k):
        return T0 + dt.timedelta(hours=k)

    assert got == {
        (h(0), "creature", 200): 2, (h(0), "creature", 500): 1, (h(0), "type", 404): 1,
        (h(1), "creature", 200): 1, (h(1), "creature", 429): 1, (h(2), "creature", 200): 1,
        (h(3), "type", 200): 1, (h(5), "creature", 200): 1,
    }
    late = spark.read.parquet(run.late).collect()
    assert [r["response_id"] for r in late] == [8]


def test_hot_resources_and_alerts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    part1, part2 = _made_up_log()
    _deliver(spark, part1 + part2, f"{root}/src/p1")
    hot = fs.WindowedRun(source_dir=f"{root}/src/*", out_dir=f"{root}/hot", checkpoint_dir=f"{root}/chk-hot")
    fs.run_windowed(spark, "hot", hot, with_late_table=False)
    rows = fs.close_windows(spark, "hot", hot).collect()
    assert [(r["resource_id"], r["n"], r["n_ok"]) for r in rows] == [(1, 3, 2)]


def test_latest_state_and_landing_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    part1, part2 = _made_up_log()
    _deliver(spark, part1, f"{root}/src/p1")
    fs.run_latest_state(spark, f"{root}/src/*", f"{root}/state", f"{root}/chk-state")
    fs.run_landing(spark, f"{root}/src/*", f"{root}/land", f"{root}/quar", f"{root}/chk-land")
    _deliver(spark, part2, f"{root}/src/p2")
    state = fs.run_latest_state(spark, f"{root}/src/*", f"{root}/state", f"{root}/chk-state")
    fs.run_landing(spark, f"{root}/src/*", f"{root}/land", f"{root}/quar", f"{root}/chk-land")
    fs.run_landing(spark, f"{root}/src/*", f"{root}/land", f"{root}/quar", f"{root}/chk-land")
    s = {r["id"]: (r["response_id"], r["base_experience"], r["n_moves"]) for r in state.collect()}
    assert s == {1: (2, 11, 2), 2: (7, 20, 2)}
    landed = sorted(r["response_id"] for r in fs.read_landed(spark, f"{root}/land").collect())
    assert landed == [1, 2, 7, 8, 9]
    quarantined = {r["response_id"]: r["reason"] for r in fs.read_quarantined(spark, f"{root}/quar").collect()}
    assert quarantined == {5: "bad_id", 10: "empty"}


def test_close_windows_when_nothing_was_emitted(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    part1, _ = _made_up_log()
    _deliver(spark, part1, f"{root}/src/p1")
    run = fs.WindowedRun(source_dir=f"{root}/src/*", out_dir=f"{root}/out", checkpoint_dir=f"{root}/chk")
    got = fs.close_windows(spark, "alerts", run).collect()
    # Made-up log: hour 0 has 4 creature lines of which 1 failed; below min_lines, so no alert.
    assert got == []
    status = fs.WindowedRun(source_dir=f"{root}/src/*", out_dir=f"{root}/out2", checkpoint_dir=f"{root}/chk2")
    assert len(fs.close_windows(spark, "status", status).collect()) == 5
