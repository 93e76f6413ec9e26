from __future__ import annotations

from dataclasses import replace

import pytest

from listinglens.catalog import all_jobs
from listinglens.plans.audits.forms import AuditForm
from listinglens.plans.audits.menus import FORM_MENUS
from listinglens.plans.audits.tickets import ticket_menu_check
from tests.builders import make_ticket, collect_tuples

FORM = AuditForm("2024-01-10 00:00:00", "2024-01-10 23:59:59", owner_no="900")


@pytest.mark.parametrize("audit", FORM_MENUS)
@pytest.mark.parametrize(
    ("field", "choice"),
    [("env", "release"), ("logtype", "MarketSearchLog"), ("full_list", " ")],
)
def test_audit_rejects_invalid_choice_and_lists_allowed_values(
    spark, data, audit, field, choice
):
    allowed_values = ", ".join(getattr(FORM_MENUS[audit], field))
    with pytest.raises(
        ValueError, match=f"{field} is '{choice}'; choose from {allowed_values}$"
    ):
        all_jobs()[audit](spark, data.path, replace(FORM, **{field: choice}))


@pytest.mark.parametrize(
    ("audit", "choice", "has_lists"),
    [
        ("missed_district", "", True),
        ("missed_district", "N", False),
        ("missed_district", False, False),
        ("exposure_district", None, False),
        ("exposure_district", "Y", True),
    ],
)
def test_empty_choices_fall_back_to_audit_defaults(
    spark, data, audit, choice, has_lists
):
    audit_df = all_jobs()[audit](
        spark, data.path, replace(FORM, env="", full_list=choice)
    )
    assert ("results" in audit_df.columns) == has_lists


def test_ticket_validation_reports_first_invalid_choice_per_audit(spark, data):
    franchise_fields = {"logtype": "MarketFranchiseListingLog"}
    data.add(
        "audit_tickets",
        [make_ticket(1, **franchise_fields), make_ticket(2, env=" ", full_list="y")],
    )
    validation_df = ticket_menu_check(spark, data.path)
    assert sorted(
        collect_tuples(
            validation_df.filter("ticket_id = 1"), "audit", "full_list", "status"
        )
    ) == [
        ("exposure_any_region", "N", "ok"),
        ("exposure_detail", "N", "ok"),
        ("exposure_district", "N", "bad_logtype"),
        ("missed_any_region", "N", "ok"),
        ("missed_district", "Y", "ok"),
    ]
    rejected_rows = collect_tuples(
        validation_df.filter("ticket_id = 2"), "env", "full_list", "status"
    )
    assert rejected_rows == [(" ", "y", "bad_env")] * 5
