"""Retry episodes per kind and hour, checked against a brute-force scan of each resource's lines."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from nestlake.operators.sequence import with_next_flagged
from nestlake.plans import fetches


def brute_force(lines: pd.DataFrame) -> dict:
    lines = lines[lines["fetched_at"].notna()].drop_duplicates("response_id")
    out = {}
    for (kind, rid), g in lines.groupby(["kind", "resource_id"], dropna=False):
        g = g.sort_values(["fetched_at", "response_id"]).reset_index(drop=True)
        failed = g["status"].eq(429) | g["status"].between(500, 599)
        seen = set()
        for i in g.index[failed]:
            hour = g.at[i, "fetched_at"].floor("h")
            if hour in seen:
                continue
            seen.add(hour)
            later = g.index[(g.index > i) & g["status"].eq(200) & g["problem"].isna()]
            cell = out.setdefault((kind, hour), [])
            if len(later):
                j = later[0]
                cell.append((j - i, (g.at[j, "fetched_at"] - g.at[i, "fetched_at"]).total_seconds()))
            else:
                cell.append(None)
    result = {}
    for k, eps in out.items():
        rec = [e for e in eps if e is not None]
        result[k] = (
            len(eps), len(rec), len(eps) - len(rec),
            sum(r for r, _ in rec) / len(rec) if rec else None,
            max((r for r, _ in rec), default=None),
            sum(s for _, s in rec) / len(rec) if rec else None,
            max((s for _, s in rec), default=None),
        )
    return result


def as_dict(df) -> dict:
    rows = df.toPandas()
    return {
        (r.kind, pd.Timestamp(r.hour)): (
            r.failed_resources, r.recovered, r.unrecovered,
            None if pd.isna(r.avg_retries) else r.avg_retries,
            None if pd.isna(r.max_retries) else r.max_retries,
            None if pd.isna(r.avg_seconds) else r.avg_seconds,
            None if pd.isna(r.max_seconds) else r.max_seconds,
        )
        for r in rows.itertuples()
    }


def assert_close(got: dict, want: dict):
    assert got.keys() == want.keys()
    for k in want:
        for a, b in zip(got[k], want[k]):
            if b is None:
                assert a is None, k
            else:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, got[k], want[k])


def test_retry_episodes_match_brute_force(spark, lake):
    lines = fetches.log_lines(spark, lake)
    want = brute_force(lines.select("response_id", "kind", "resource_id", "status", "fetched_at", "problem").toPandas())
    got = as_dict(fetches.retry_episodes(lines))
    assert want, "the log should hold failures"
    assert_close(got, want)


# A made-up fetch log: one hot resource retried across hours and days (one of
# its 200 bodies marked truncated), tied timestamps, a repeated delivery, a
# failure never recovered and a null id.
T0 = dt.datetime(2026, 6, 1, 10, 50)


def _made_up_log(spark):
    rows = []
    rid = 0

    def line(kind, resource, status, minutes):
        nonlocal rid
        rid += 1
        rows.append((rid, kind, resource, status, T0 + dt.timedelta(minutes=minutes)))

    for m in range(0, 600, 7):
        line("creature", 1, 429 if m % 3 else 200, m)
    line("creature", 2, 500, 0)
    line("creature", 2, 503, 5)
    line("creature", 2, 404, 15)
    line("creature", 2, 200, 3 * 24 * 60)
    line("type", 3, 502, 0)
    line("type", 3, 200, 0)
    line("type", 3, 200, 0)
    line("type", 4, 429, 30)
    line("type", None, 503, 1)
    line("type", None, 200, 90)
    rows.append(rows[-1])
    df = spark.createDataFrame(rows, "response_id bigint, kind string, resource_id bigint, status int, fetched_at timestamp")
    return df.withColumn("problem", F.when(df.status == 200, F.when(df.response_id == 4, F.lit("truncated"))))


@pytest.mark.parametrize("bucket_hours", [1, 24])
def test_retry_episodes_edge_cases(spark, bucket_hours):
    log = _made_up_log(spark)
    want = brute_force(log.toPandas())
    got = as_dict(fetches.retry_episodes(log.dropDuplicates(["response_id"])))
    assert_close(got, want)
    assert got[("creature", pd.Timestamp("2026-06-01 10:00"))][:3] == (2, 2, 0)
    assert got[("type", pd.Timestamp("2026-06-01 11:00"))][:3] == (1, 0, 1)

    seq = with_next_flagged(
        log.dropDuplicates(["response_id"]).withColumn("ok", (log.status == 200) & log.problem.isNull()),
        ["kind", "resource_id"], "fetched_at", "ok", tiebreak="response_id", bucket_seconds=3600 * bucket_hours,
    ).toPandas()
    for _, g in seq.groupby(["kind", "resource_id"], dropna=False):
        g = g.sort_values(["fetched_at", "response_id"]).reset_index(drop=True)
        assert list(g["ordinal"]) == list(range(1, len(g) + 1))
        for i, r in g.iterrows():
            later = g[(g.index > i) & g["ok"]]
            if later.empty:
                assert r["next_flagged"] is None
            else:
                assert r["next_flagged"]["response_id"] == later.iloc[0]["response_id"]
                assert r["next_flagged"]["ordinal"] == later.index[0] + 1
