"""Test that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from clickloom.plans import analytics, receipts
from clickloom.plans.shared import ATTEMPTS, EVENTS, START_TIMESTAMP
from tests.support import group_rows, query, collect_rows


@pytest.fixture(params=["large_data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_is_within_five_percent(spark, tables):
    exact_sql = f"""
        SELECT project_name, period, count(DISTINCT user_no) AS users, count(DISTINCT mac_address) AS devices
        FROM (SELECT *, unnest([strftime(date_trunc('week', {START_TIMESTAMP}), '%Y-%m-%d'), 'all']) AS period FROM {EVENTS})
        WHERE project_name IS NOT NULL AND screen_start_time IS NOT NULL GROUP BY ALL"""
    exact = group_rows(query(tables, exact_sql), "project_name", "period")
    estimated = group_rows(
        collect_rows(analytics.approx_active_users(spark, tables)),
        "project_name",
        "period",
    )
    assert estimated.keys() == exact.keys()
    for key, [row] in estimated.items():
        for column in ("users", "devices"):
            assert row[column] == pytest.approx(exact[key][0][column], rel=0.05)


def test_approx_hot_resources_finds_all_heavy_hitters_within_error_bound(spark, tables):
    exact_sql = """
        SELECT body.payload.metadata.url AS url, count(*) AS n FROM app_events WHERE url IS NOT NULL GROUP BY ALL"""
    exact = {row["url"]: row["n"] for row in query(tables, exact_sql)}
    total = sum(exact.values())
    rows = collect_rows(analytics.approx_hot_resources(spark, tables))
    assert {url for url, count in exact.items() if count >= 0.005 * total} <= {
        row["url"] for row in rows
    }
    for row in rows:
        assert row["total_rows"] == total
        assert exact[row["url"]] >= 0.004 * total
        assert abs(row["estimated_rows"] - exact[row["url"]]) <= 0.001 * total


def test_approx_latency_quantiles_are_within_rank_error(spark, tables):
    exact_sql = f"""
        SELECT collector_url, date_trunc('week', sent_at)::DATE AS week_start, list_sort(list(elapsed_ms)) AS times
        FROM {ATTEMPTS} JOIN delivery_runs USING (run_id)
        WHERE elapsed_ms IS NOT NULL AND NOT transport_error GROUP BY ALL"""
    exact = group_rows(query(tables, exact_sql), "collector_url", "week_start")
    estimated = group_rows(
        collect_rows(receipts.approx_latency_quantiles(spark, tables)),
        "collector_url",
        "week_start",
    )
    assert estimated.keys() == exact.keys()
    for key, [row] in estimated.items():
        latencies = exact[key][0]["times"]
        rank_tolerance = 0.002 * len(latencies) + 1
        assert row["replies"] == len(latencies)
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            min_rank = bisect_left(latencies, row[column]) + 1
            max_rank = bisect_right(latencies, row[column])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(latencies)
                <= max_rank + rank_tolerance
            )
