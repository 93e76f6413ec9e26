"""Force the large-data code paths on small inputs and check that they return the same rows."""

from __future__ import annotations

import pytest

from listinglens import presets
from listinglens.catalog import all_jobs, get_module_jobs
from listinglens.operators import dimensions, filing, joins, ordering, pairing, verdicts
from listinglens.plans.ranking import rivals
from tests.odd_tables import generate_edge_case_tables
from tests.sql_checks import assert_matches_definition


@pytest.mark.parametrize(
    "name",
    [
        "appearances_against_shop_state",
        "compact_log",
        "exposure_any_region",
        "exposure_district",
        "merge_feed_into_log",
        "miss_causes",
        "missed_any_region",
        "missed_district",
        "page_depth_profile",
        "shop_competitors",
        "shop_history",
        "shop_missing_spells",
        "stream_ticket_evidence",
        "ticket_audit_batch",
        "ticket_diagnosis",
        "ticket_peer_comparison",
    ],
)
def test_matches_reference_sql_with_hot_keys_and_broadcast_disabled(
    spark, tmp_path, monkeypatch, configure, name
):
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_WINDOW", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 2)
    monkeypatch.setattr(filing, "ROWS_PER_LANE", 2)
    monkeypatch.setattr(pairing, "MIN_PAIRS_PER_TASK", 2)
    monkeypatch.setattr(verdicts, "MAX_TIES_IN_ONE_TASK", 1)
    monkeypatch.setattr(rivals, "SHOPS_PER_STRETCH", 2)
    monkeypatch.setattr(dimensions, "MAX_BROADCAST_CODES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data = generate_edge_case_tables(tmp_path, seed=11)
    result = (all_jobs() | get_module_jobs(presets))[name](spark, data.path).toArrow()
    assert result.num_rows > 0
    assert_matches_definition(result, name, data.path)
