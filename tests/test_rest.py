"""The distributed REST fetcher with a fake transport (no network)."""

from pyspark.sql import functions as F

from nestlake.sources.fetch_log import classified, final_attempts
from nestlake.sources.rest import fetch_resources, id_range_requests


def test_fetch_logs_every_attempt_and_retries(spark):
    calls = {}

    def fake_transport(url, timeout):
        # Made-up API for the test: 404 for multiples of 7, one 500 then 200 for
        # multiples of 5, always 503 for id 13, otherwise a small document.
        rid = int(url.rstrip("/").split("/")[-1])
        calls[url] = calls.get(url, 0) + 1
        if rid % 7 == 0:
            return 404, None
        if rid == 13:
            return 503, "<html>unavailable</html>"
        if rid % 5 == 0 and "retry" not in url:
            return (500, "boom") if rid % 10 == 5 else (200, f'{{"id": {rid}, "name": "n{rid}"}}')
        return 200, f'{{"id": {rid}, "name": "n{rid}"}}'

    reqs = id_range_requests(spark, "creature", 1, 31, partitions=4)
    log = fetch_resources(reqs, "https://api.example.invalid/v2/{kind}/{id}/", fake_transport, max_attempts=3, backoff=0.0)
    rows = log.collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["resource_id"], []).append(r["status"])
    assert set(by_id) == set(range(1, 31))
    assert by_id[7] == [404] and by_id[14] == [404]
    assert by_id[13] == [503, 503, 503]
    assert by_id[15] == [500, 500, 500]
    assert by_id[10] == [200] and by_id[1] == [200]
    assert len({r["response_id"] for r in rows}) == len(rows)
    last = {r["resource_id"]: r["status"] for r in final_attempts(classified(log)).collect()}
    assert last[13] == 503 and last[7] == 404 and last[2] == 200
    valid = classified(log).where((F.col("status") == 200) & F.col("problem").isNull()).count()
    assert valid == sum(1 for s in by_id.values() if s[-1] == 200)


def test_fetched_log_lands_and_ingests(spark):
    import tempfile

    from nestlake.plans.fetches import land
    from nestlake.sources.fetch_log import classified
    from nestlake.sources.ingest import raw_rows

    def fake_transport(url, timeout):
        # Made-up type documents: id 4 is missing, id 5 answers with a truncated body.
        rid = int(url.rstrip("/").split("/")[-1])
        if rid == 4:
            return 404, None
        if rid == 5:
            return 200, '{"id": 5, "name": "tru'
        return 200, f'{{"id": {rid}, "name": "t{rid}", "damage_relations": {{"double_damage_to": []}}}}'

    reqs = id_range_requests(spark, "type", 1, 8, partitions=3)
    log = fetch_resources(reqs, "https://api.example.invalid/v2/{kind}/{id}/", fake_transport, backoff=0.0)
    landing = tempfile.mkdtemp(prefix="rest-landing-")
    # Fetching has side effects, so the fetched lines are materialised once before use.
    lines = spark.createDataFrame(log.collect(), log.schema)
    landed = land(spark, classified(lines), landing)
    raw = raw_rows(landed, "type").collect()
    assert sorted(r["id"] for r in raw) == [1, 2, 3, 6, 7]
    assert all(r["damage_relations"]["double_damage_to"] == [] for r in raw)
