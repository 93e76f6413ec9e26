"""Difference-in-differences estimates of the effect of upgrading a shop to a higher ad kind.

A shop's exposure on any page and its rank across pages are compared before and after the upgrade.
The corresponding change in the control group (shops in the same segment that never changed ad
kind) is subtracted to remove segment-wide trends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens.functions.labels import first_matching_label
from listinglens.operators.dimensions import SEGMENT_KEYS, eligible_shops
from listinglens.operators.scans import listings
from listinglens.operators.tallies import (
    get_nonempty_listings,
    aggregate_daily_exposure,
    build_shop_daily_exposure,
)
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.plans.models.fitting import ad_tier
from listinglens.plans.ranking.ads import build_ad_kind_spells
from listinglens.sources.stored import VersionedOutput
from listinglens.sources.tables import read_log, read_tables
from listinglens.sources.workspace import resolve_job_dir, materialize

# Reasons an upgrade may have no estimate.
EXCLUSION_REASONS = ("not_eligible", "no_days_before", "no_days_after", "no_controls")

_SUM_COLUMNS = ("eligible_requests", "shown_requests", "ranked_requests", "rank_sum")


def estimate_upgrade_effects(
    log: DataFrame, shops: DataFrame, codes: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate each upgrade's show rate and rank gains, or set its exclusion reason (``obstacle``).

    Controls are same-segment shops that always had the treated shop's previous ad kind, falling
    back to all shops in the segment whose ad kind never changed. They are pre-aggregated by day to
    avoid a pairwise shop join. A rank gain also requires the shop and its controls to have been
    shown both before and after the upgrade.
    """
    spells = materialize(_with_spell_context(build_ad_kind_spells(listings(log))))
    exposure_counts = aggregate_daily_exposure(
        get_nonempty_listings(log, codes, "page_offset"), across_pages=True
    )
    shop_segments = eligible_shops(shops, codes).select("shop_no", *SEGMENT_KEYS)
    daily_exposure = materialize(
        build_shop_daily_exposure(materialize(exposure_counts), shop_segments)
    )

    controls = daily_exposure.join(
        spells.filter("is_only_spell").select("shop_no", "ad_kind"), "shop_no"
    )
    sums = F.struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    segment_day_keys = ["log_dt", *SEGMENT_KEYS]
    controls_by_kind = controls.groupBy(
        *segment_day_keys, F.col("ad_kind").alias("from_kind")
    )
    upgrades = _find_upgrades(spells)
    observations = (
        _explode_comparison_days(upgrades, window_days)
        .join(
            daily_exposure.withColumn("own", F.struct(*_SUM_COLUMNS)),
            ["shop_no", "log_dt"],
        )
        .join(
            controls.groupBy(*segment_day_keys).agg(sums.alias("any_kind")),
            segment_day_keys,
            "left",
        )
        .join(
            controls_by_kind.agg(sums.alias("same_kind")),
            [*segment_day_keys, "from_kind"],
            "left",
        )
        .withColumn("control", F.coalesce("same_kind", "any_kind"))
    )
    show_rate_cols = ("shown_requests", "eligible_requests")
    rank_cols = ("rank_sum", "ranked_requests")
    effects = observations.groupBy("shop_no", "upgraded_on").agg(
        F.count_if(~F.col("after")).alias("days_before"),
        F.count_if("after").alias("days_after"),
        _ratio_of_sums("own", *show_rate_cols, after=False).alias("show_rate_before"),
        (
            _ratio_change("own", *show_rate_cols)
            - _ratio_change("control", *show_rate_cols)
        ).alias("show_rate_gain"),
        _ratio_of_sums("own", *rank_cols, after=False).alias("rank_before"),
        (_ratio_change("control", *rank_cols) - _ratio_change("own", *rank_cols)).alias(
            "rank_gain"
        ),
    )
    exclusion_conditions = (
        F.col("category_cd").isNull(),
        F.col("days_before") == 0,
        F.col("days_after") == 0,
        F.col("show_rate_gain").isNull(),
    )
    return (
        upgrades.select("shop_no", "upgraded_on", "from_kind", "to_kind")
        .join(shop_segments, "shop_no", "left")
        .join(effects, ["shop_no", "upgraded_on"], "left")
        .fillna(0, ["days_before", "days_after"])
        .withColumn(
            "obstacle",
            first_matching_label(
                dict(zip(EXCLUSION_REASONS, exclusion_conditions, strict=True))
            ),
        )
        .drop(*SEGMENT_KEYS)
    )


def summarize_upgrade_effects(effects: DataFrame) -> DataFrame:
    """Aggregate upgrade counts, exclusions by reason and mean gains per ad kind transition.

    Mean gains cover the ``estimated`` upgrades and are reported with standard errors. A positive
    rank gain means the shop's position improved.
    """
    is_estimated = F.col("obstacle").isNull()
    agg_exprs = [
        F.count("*").alias("upgrades"),
        F.count_if(is_estimated).alias("estimated"),
    ]
    agg_exprs += [
        F.count_if(F.col("obstacle") == reason).alias(reason)
        for reason in EXCLUSION_REASONS
    ]
    for metric in ("show_rate", "rank"):
        before_col = f"{metric}_before"
        gain_col = f"{metric}_gain"
        agg_exprs += [
            F.avg(F.when(F.col(gain_col).isNotNull(), F.col(before_col))).alias(
                before_col
            ),
            F.avg(gain_col).alias(gain_col),
            F.try_divide(F.stddev(gain_col), F.sqrt(F.count(gain_col))).alias(
                f"{gain_col}_error"
            ),
        ]
    rank_gain_count = F.count("rank_gain").alias("with_rank_gain")
    return effects.groupBy("from_kind", "to_kind").agg(*agg_exprs, rank_gain_count)


def _with_spell_context(spells: DataFrame) -> DataFrame:
    shop_window = Window.partitionBy("shop_no").orderBy("first_day")
    spell_number = F.row_number().over(shop_window)
    is_last = F.lead("first_day").over(shop_window).isNull()
    return spells.withColumns(
        {
            "previous": F.lag(F.struct("ad_kind", "first_day", "last_day")).over(
                shop_window
            ),
            "follows_first": spell_number == 2,
            "is_last": is_last,
            "is_only_spell": (spell_number == 1) & is_last,
        }
    )


def _find_upgrades(spells: DataFrame) -> DataFrame:
    return spells.filter(
        ad_tier(F.col("ad_kind")) > ad_tier(F.col("previous.ad_kind"))
    ).withColumns(
        {
            "upgraded_on": F.col("first_day"),
            "from_kind": F.col("previous.ad_kind"),
            "to_kind": F.col("ad_kind"),
        }
    )


def _explode_comparison_days(upgrades: DataFrame, window_days: int) -> DataFrame:
    """Explode each upgrade into its pre-period and post-period (``after``) days.

    Only days with an unambiguous ad kind are kept. The last day of the old spell and the first day
    of the new one are excluded: either may mix ad kinds, and the shop was shown on both by
    definition, which would bias its show rate upward.
    """
    old_end = F.col("previous.last_day")
    new_start = F.col("first_day")
    day = F.col("log_dt")
    pre_period = F.sequence(F.date_sub(old_end, window_days), F.date_sub(old_end, 1))
    post_period = F.sequence(
        F.date_add(new_start, 1), F.date_add(new_start, window_days)
    )
    return (
        upgrades.withColumn("log_dt", F.explode(F.concat(pre_period, post_period)))
        .filter(F.col("follows_first") | (day > F.col("previous.first_day")))
        .filter(F.col("is_last") | (day < F.col("last_day")))
        .select(
            "shop_no",
            "log_dt",
            "upgraded_on",
            "from_kind",
            (day > new_start).alias("after"),
        )
    )


def _ratio_of_sums(
    struct_col: str, numerator: str, denominator: str, after: bool
) -> Column:
    """Compute a ratio of sums over the pre-period or post-period days that have controls."""
    is_included = (F.col("after") == after) & F.col("control").isNotNull()
    sums = (
        F.sum(F.when(is_included, F.col(struct_col)[name]))
        for name in (numerator, denominator)
    )
    return F.try_divide(*sums)


def _ratio_change(struct_col: str, numerator: str, denominator: str) -> Column:
    ratio_before = _ratio_of_sums(struct_col, numerator, denominator, after=False)
    return _ratio_of_sums(struct_col, numerator, denominator, after=True) - ratio_before


def ad_upgrade_effect(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    window_days: int = 7,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate the exposure and rank gains for each transition to a higher ad kind.

    Per-upgrade effects are also persisted to answer questions from individual shop owners.
    """
    if window_days < 1:
        raise ValueError(f"The window must be at least one day, but is {window_days}")
    shops, codes = read_tables(spark, data_dir, "shops", "codes")
    effects = estimate_upgrade_effects(
        read_log(spark, data_dir, days), shops, codes, window_days
    )
    return summarize_upgrade_effects(
        VersionedOutput(spark, resolve_job_dir(spark, out_dir, "ad_upgrades")).write(
            effects
        )
    )
