"""Jobs that compute bounds or fit models must handle empty input, as days without data are normal."""

from __future__ import annotations

import pytest

from listinglens.catalog import all_jobs


@pytest.mark.parametrize(
    "name",
    [
        "ad_upgrade_effect",
        "approx_heavy_shops",
        "approx_similar_neighborhoods",
        "audit_export_sorted",
        "demand_week_over_week",
        "exposure_anomaly_model",
        "land_log_feed",
        "merge_feed_into_log",
        "miss_causes",
        "neighborhood_demand_clusters",
        "report_backfill",
        "restate_late_days",
        "retire_log_days",
        "sample_requests_stratified",
        "search_term_demand",
        "shop_market_components",
        "shop_prominence",
        "stream_minute_load",
        "stream_ticket_evidence",
        "ticket_audit_batch",
        "ticket_peer_comparison",
        "top_slot_model",
    ],
)
def test_empty_input_returns_no_rows(spark, data, name):
    assert all_jobs()[name](spark, data.path).collect() == []
