"""Landing-table reports agree with their reference SQL; the size quantiles stay within their rank bound."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from feedloom.plans import feeds
from feedloom.plans import reference_sql as Q
from tests.conftest import assert_same_rows

CASES = [
    (feeds.replayed_landing_rows, Q.REPLAYED_LANDING_ROWS_SQL),
    (feeds.fetch_status_daily, Q.FETCH_STATUS_DAILY_SQL),
    (feeds.late_landing_report, Q.LATE_LANDING_REPORT_SQL),
    (feeds.results_count_mismatch, Q.RESULTS_COUNT_MISMATCH_SQL),
    (feeds.latest_fetch_per_request, Q.LATEST_FETCH_PER_REQUEST_SQL),
    (feeds.unfetched_requests, Q.UNFETCHED_REQUESTS_SQL),
    (feeds.declared_team_count, Q.DECLARED_TEAM_COUNT_SQL),
    (feeds.request_quota_plan, Q.REQUEST_QUOTA_PLAN_SQL),
    (feeds.call_rate_per_minute, Q.CALL_RATE_PER_MINUTE_SQL),
    (feeds.run_latency_report, Q.RUN_LATENCY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_body_size_quantiles_within_rank_bound(spark, odd):
    got = {r["source"]: r for r in feeds.approx_body_size_quantiles(spark, odd).collect()}
    con = duckdb.connect()
    for source in ("league_feed", "team_feed", "standing_feed"):
        lengths = sorted(r[1] for r in con.execute(
            f"SELECT DISTINCT fetch_id, length(body) FROM '{odd}/{source}.parquet' WHERE body IS NOT NULL"
        ).fetchall())
        n = len(lengths)
        row = got[source]
        assert row["n"] == n and row["max_chars"] == lengths[-1]
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lengths) if v == row[col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_run_summary_counts_match_tables(spark, sf001):
    from feedloom.plans import tables as T
    summary = {r["run_id"]: r for r in feeds.run_summary(spark, sf001).collect()}
    for name, job in [("leagues", T.leagues_table), ("teams", T.teams_table), ("venues", T.venues_table),
                      ("countrys", T.countries_table), ("standings", T.standings_table)]:
        counts = {r["run_id"]: r["count"] for r in job(spark, sf001).groupBy("run_id").count().collect()}
        for run_id, row in summary.items():
            assert row[name] == counts.get(run_id, 0), (name, run_id)
    fan = feeds.covered_league_fanout(spark, sf001)
    per = {r["run_id"]: r for r in fan.groupBy("run_id").agg(
        F.count("*").alias("requests"), F.count("team_fetch_id").alias("team_bodies"),
        F.count("standing_fetch_id").alias("standing_bodies")).collect()}
    for run_id, row in summary.items():
        ref = per.get(run_id)
        assert row["requests"] == (ref["requests"] if ref else 0)
        assert row["team_bodies"] == (ref["team_bodies"] if ref else 0)
