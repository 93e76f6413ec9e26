"""Model each shop's expected daily exposure and detect unexplained shortfalls.

A logistic regression predicts the probability that a request in a shop's segment returns the shop.
Features cover competition in the segment, the shop's ad kind and score relative to competitors, its
closures, and its shop table state that day. Expected exposure is probability times daily requests.

Features derived from result lists use earlier days only. Same-day lists would leak the target, and
the model would then predict the outages it is meant to detect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from listinglens.functions.documents import CLOSURE_FIELDS, closures, period_contains
from listinglens.functions.json_text import as_number
from listinglens.functions.times import HOUR, day_literal, interval, to_local
from listinglens.operators.dimensions import (
    SEGMENT_KEYS,
    categories,
    is_yes,
    with_segment,
)
from listinglens.operators.joins import prevent_broadcast, broadcast_if_small
from listinglens.operators.requests import appearances
from listinglens.operators.scans import get_day_range, listings
from listinglens.operators.shop_changes import build_shop_history
from listinglens.operators.tallies import (
    aggregate_daily_exposure,
    build_shop_daily_exposure,
)
from listinglens.periods import ALL_DAYS, NO_DAYS, DayRange
from listinglens.plans.models.fitting import (
    ad_tier,
    fit_logistic,
    log_odds,
    write_error_metrics,
    assemble_features,
)
from listinglens.sources.stored import VersionedOutput
from listinglens.sources.tables import read_log, read_tables
from listinglens.sources.workspace import resolve_job_dir, materialize
from listinglens.vocabulary import NO_AD

_SEGMENT_DAY_KEYS = ["log_dt", *SEGMENT_KEYS]
_HISTORY_COLUMNS = ("past_shows", "past_chances")


def build_shop_day_facts(
    log: DataFrame, shops: DataFrame, updates: DataFrame, codes: DataFrame
) -> DataFrame:
    """Build the model inputs: one row per existing shop and day with requests in its segment.

    Requests with no results are included, since the worst outages appear as empty results.
    """
    daily_exposure = materialize(
        aggregate_daily_exposure(with_segment(listings(log), codes))
    )
    snapshots = _get_noon_snapshots(
        build_shop_history(shops, updates), get_day_range(daily_exposure, "log_dt")
    )
    shop_days = build_shop_daily_exposure(
        daily_exposure, snapshots.join(categories(codes), "category_cd", "left_semi")
    )

    last_served = F.last("served", ignorenulls=True).over(
        _preceding_days_window("shop_no")
    )
    shop_days = shop_days.join(
        prevent_broadcast(_get_served_attributes(log)), ["shop_no", "log_dt"], "left"
    )
    shop_days = shop_days.withColumn("served", last_served)
    is_closed = F.exists(
        "served.closures", lambda period: period_contains(period, F.col("log_dt"))
    )
    shop_days = shop_days.select(
        "shop_no",
        *_SEGMENT_DAY_KEYS,
        "eligible_requests",
        "shown_requests",
        "in_service",
        "served.tier",
        "served.score",
        is_closed.eqNullSafe(True).alias("closed"),
    )
    shop_days = materialize(shop_days)

    is_available = (F.col("in_service") & ~F.col("closed")).cast("int")
    segment_stats = shop_days.groupBy(*_SEGMENT_DAY_KEYS).agg(
        F.sum(is_available * F.col("shown_requests")).alias("past_shows"),
        F.sum(is_available * F.col("eligible_requests")).alias("past_chances"),
        F.avg("tier").alias("usual_tier"),
        F.avg("score").alias("usual_score"),
    )
    prior_totals = {
        name: F.sum(name).over(_preceding_days_window(*SEGMENT_KEYS))
        for name in _HISTORY_COLUMNS
    }
    return shop_days.join(
        broadcast_if_small(segment_stats.withColumns(prior_totals)), _SEGMENT_DAY_KEYS
    )


def flag_exposure_anomalies(
    facts: DataFrame, run_dir: str, held_out_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Flag shop days more than ``threshold`` standard deviations below their expected exposure.

    The model is trained on all but the last ``held_out_days``. Requests within a day are not
    independent, so the binomial variance is scaled up by the overdispersion measured on the
    training days. A segment's first day has no history and is never flagged.
    """
    facts = materialize(facts)
    period = get_day_range(facts, "log_dt")
    if (
        period != NO_DAYS
        and not 0 <= held_out_days <= (period.last - period.first).days
    ):
        raise ValueError(
            f"Cannot hold out {held_out_days} of the days {period} and still train"
        )
    is_training = F.col("log_dt") <= period.last - timedelta(days=held_out_days)
    requests = F.col("eligible_requests")
    shown = F.col("shown_requests")
    training_counts = facts.filter(is_training).withColumns(
        {"trials": requests, "successes": shown}
    )
    features = _build_features()
    model = fit_logistic(training_counts, features, run_dir)

    probability = F.least(F.greatest("prediction", F.lit(0.001)), F.lit(0.999))
    scored = model.transform(assemble_features(facts, features)).withColumns(
        {
            "expected": requests * probability,
            "deviation": F.sqrt(requests * probability * (1 - probability)),
        }
    )
    scored = materialize(scored.drop("features"))
    expected = F.col("expected")
    base_rate, dispersion = (
        scored.filter(is_training)
        .agg(
            F.sum(shown) / F.sum(requests),
            F.var_pop((shown - expected) / F.col("deviation")),
        )
        .first()
    )
    write_error_metrics(
        scored.filter(~is_training),
        run_dir,
        shown,
        expected,
        requests * (base_rate or 0.0),
    )

    stddev = F.col("deviation") * max(dispersion or 0.0, 1.0) ** 0.5
    # Never flag a single miss on a low-traffic day, however high the predicted probability.
    exceeds_threshold = expected - shown > F.greatest(threshold * stddev, F.lit(1.0))
    is_shortfall = exceeds_threshold & F.col("past_chances").isNotNull()
    return scored.select(
        "shop_no",
        "log_dt",
        "in_service",
        "closed",
        "eligible_requests",
        "shown_requests",
        expected.alias("expected_requests"),
        ((shown - expected) / stddev).alias("z_score"),
        is_shortfall.alias("shortfall"),
        (~is_training).alias("held_out"),
    )


def _preceding_days_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("log_dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _get_noon_snapshots(history: DataFrame, period: DayRange) -> DataFrame:
    """Return a daily snapshot of each shop's segment and service status as of local noon."""

    def next_noon_date(ts_col: str) -> Column:
        return (to_local(F.col(ts_col)) + interval(12 * HOUR)).cast("date")

    first_day = F.greatest(next_noon_date("valid_from"), day_literal(period.first))
    last_day = F.least(
        F.date_sub(next_noon_date("valid_to"), 1), day_literal(period.last)
    )
    return history.filter(first_day <= last_day).select(
        "shop_no",
        F.explode(F.sequence(first_day, last_day)).alias("log_dt"),
        F.col("rgn2_cd").alias("district_cd"),
        F.col("ct_cd").alias("category_cd"),
        (is_yes("use_yn") & F.col("block_yn").eqNullSafe("N")).alias("in_service"),
    )


def _get_served_attributes(log: DataFrame) -> DataFrame:
    """Return the most frequently ``served`` ad tier and closures, with score, per shop and day."""
    shop_appearances = appearances(
        listings(log), "ad_kind", "shop_score", *CLOSURE_FIELDS
    )
    variants = shop_appearances.groupBy(
        "shop_no", "log_dt", "ad_kind", *CLOSURE_FIELDS
    ).agg(
        F.count("*").alias("count"),
        F.avg(as_number(F.col("shop_score"))).alias("score"),
    )
    tier = ad_tier(F.coalesce("ad_kind", F.lit(NO_AD))).alias("tier")
    most_frequent = F.max(
        F.struct("count", tier, "score", closures().alias("closures"))
    )
    return variants.groupBy("shop_no", "log_dt").agg(most_frequent.alias("served"))


def _build_features() -> dict[str, Column]:
    past_shown, past_eligible = map(F.col, _HISTORY_COLUMNS)
    competition = 1 - F.try_divide(past_shown, past_eligible)
    relative_tier = F.col("tier") - F.col("usual_tier")
    relative_score = F.tanh((F.col("score") - F.col("usual_score")) / 50)
    return {
        "usual_rate": log_odds(past_shown, past_eligible),
        "new_segment": past_eligible.isNull(),
        "never_listed": past_eligible.isNotNull() & F.col("tier").isNull(),
        "demand": F.log("eligible_requests"),
        "tier_lead": relative_tier,
        "tier_lead when contested": relative_tier * competition,
        "score_lead": relative_score,
        "score_lead when contested": relative_score * competition,
        "closed": F.col("closed"),
        "out_of_service": ~F.col("in_service"),
    }


def exposure_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    held_out_days: int = 7,
    threshold: float = 3.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a model of each shop's expected daily exposure and flag unexplained shortfalls.

    Each run saves its model and held-out error metrics to a new versioned directory.
    """
    reference_tables = read_tables(spark, data_dir, "shops", "shop_updates", "codes")
    facts = build_shop_day_facts(read_log(spark, data_dir, days), *reference_tables)
    run_dir = VersionedOutput(
        spark, resolve_job_dir(spark, out_dir, "exposure_anomalies")
    ).next_path()
    return flag_exposure_anomalies(facts, run_dir, held_out_days, threshold)
