"""Planning, rehearsing and timing of fetches, against plain passes over the log."""

import datetime as dt
import math
import random
from collections import defaultdict

from nestlake.operators.ranges import consecutive_runs, exact_quantile
from nestlake.plans import fetch_planning
from nestlake.plans.fetches import land
from nestlake.plans.quality import referential_integrity_report
from nestlake.sources.fetch_log import body_problem, classified
from nestlake.sources.tables import read_table


def log_of(spark, lake):
    """The different lines of the log by resource, in order."""
    lines = {r.response_id: r for r in read_table(spark, lake, "api_responses").collect()}
    out = defaultdict(list)
    for r in sorted(lines.values(), key=lambda r: (r.fetched_at, r.response_id)):
        out[r.kind, r.resource_id].append(r)
    return out


def test_plan_covers_needed_ids_and_no_others(spark, lake):
    log = log_of(spark, lake)
    last = {key: rows[-1] for key, rows in log.items()}
    needed = {k for k, r in last.items() if r.status != 404 and not (r.status == 200 and body_problem(r.body, r.resource_id) is None)}
    refs = {(fetch_planning.MISSING_KINDS[r.check], r.ref_id) for r in referential_integrity_report(spark, lake).collect()}
    needed |= refs - set(log)
    rows = fetch_planning.fetch_plan(spark, lake).collect()
    covered = [(r.kind, i) for r in rows for i in range(r.first_id, r.last_id + 1)]
    assert len(covered) == len(set(covered)) and set(covered) == needed
    assert not any((r.kind, r.last_id + 1) in needed or (r.kind, r.first_id - 1) in needed for r in rows)


def test_runs_across_buckets(spark):
    edge = 1 << 16
    runs = [("a", -edge - 3, -edge + 2), ("a", -5, 7), ("a", edge - 1, edge - 1), ("a", edge + 1, 3 * edge + 5), ("b", edge, edge), ("b", 2 * edge, 3 * edge - 1)]
    ids = [(k, i) for k, a, b in runs for i in range(a, b + 1)]
    rows = spark.createDataFrame(ids + ids[:100] + [("a", None)], "k string, i long")
    assert sorted(map(tuple, consecutive_runs(rows, ["k"], "i").collect())) == sorted(runs)


def test_quantiles_of_wide_values(spark):
    draw = random.Random(4)
    groups = {g: [draw.choice([draw.randint(-(2**62), 2**62), draw.randint(-3, 3), 70_000]) for _ in range(n)] for g, n in (("a", 1), ("b", 99), ("c", 1000))}
    rows = spark.createDataFrame([(g, v) for g, x in groups.items() for v in x] + [("c", None)], "g string, v long")
    for percent in (1, 50, 99, 100):
        want = {(g, sorted(x)[math.ceil(percent * len(x) / 100) - 1]) for g, x in groups.items()}
        assert set(map(tuple, exact_quantile(rows, ["g"], "v", percent, "q").collect())) == want


def test_landing_delays(spark, lake):
    days = defaultdict(list)
    for rows in log_of(spark, lake).values():
        for r in rows:
            days[r.kind, r.fetched_at.date()].append((r.landed_at - r.fetched_at) / dt.timedelta(microseconds=1))
    want = []
    for key, delays in days.items():
        delays.sort()
        late = sum(d > 7200e6 for d in delays)
        n = len(delays)
        want.append((*key, n, late, late / n, delays[-(-99 * n // 100) - 1] / 1e6, delays[-1] / 1e6))
    assert sorted(map(tuple, fetch_planning.landing_delay_report(spark, lake).collect())) == sorted(want)


def rehearsed(log, most):
    out = []
    for (kind, i), rows in log.items():
        for n, r in enumerate(rows[:most], 1):
            out.append((kind, i, n, r.url, r.status, r.body))
            if not (r.status == 429 or 500 <= r.status < 600):
                break
    return sorted(out, key=repr)


def test_recorded_answers_are_fetched_in_order(spark, lake, tmp_path):
    log = log_of(spark, lake)
    rows = fetch_planning.fetch_recorded(spark, lake, log_dir=str(tmp_path / "log"))
    found = rows.collect()
    assert sorted(((r.kind, r.resource_id, r.attempt, r.url, r.status, r.body) for r in found), key=repr) == rehearsed(log, 5)
    assert len({r.response_id for r in found}) == len(found)
    order = sorted(found, key=lambda r: (r.kind, r.resource_id, r.attempt))
    assert all(a.fetched_at < b.fetched_at for a, b in zip(order, order[1:]) if (a.kind, a.resource_id) == (b.kind, b.resource_id))
    kept = rows.where("status < 429")
    assert land(spark, classified(kept), str(tmp_path / "landing")).count() == sum(
        r.status == 200 and body_problem(r.body, r.resource_id) is None for r in found
    )


def test_given_ranges_and_attempts(spark, sf001):
    log = {k: v for k, v in log_of(spark, sf001).items() if k[0] == "creature" and 1 <= k[1] <= 60 or k == ("type", 3)}
    ranges = {"creature": [(1, 40), (20, 60)], "type": [(3, 3)], "evolution-chain": []}
    found = fetch_planning.fetch_recorded(spark, sf001, ranges, max_attempts=1).collect()
    assert sorted(((r.kind, r.resource_id, r.attempt, r.url, r.status, r.body) for r in found), key=repr) == rehearsed(log, 1)
