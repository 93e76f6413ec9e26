"""Audit parameters and filters submitted by support staff."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.functions.documents import has_results
from listinglens.functions.text import validate_pattern, equals_if_provided, matches
from listinglens.operators.scans import (
    filter_by_time_window,
    with_local_timestamp,
    filter_traffic,
)
from listinglens.periods import TimeWindow
from listinglens.plans.audits.menus import FormMenu
from listinglens.vocabulary import PRODUCTION


@dataclass(frozen=True)
class AuditForm:
    """Parameters for an audit of the current log.

    Attributes:
        start, end: Local times, ``yyyy-MM-dd HH:mm:ss[.SSS]``, both inclusive.
        env, logtype: The traffic to audit, as named by the service. Each audit has its own allowed
            logtypes, including a default, and rejects any other.
        owner_no, shop_no, neighborhood_cd, neighborhood_nm, category_cd, category_nm:
            Exact-match filters, ignored when empty. The neighborhood refers to the user's location.
        shop_pattern: A regular expression that must match somewhere in the shop number.
        hour_band: On every day, keep only the hours from the start hour through the end hour.
        keep_empty: Count requests with no results as misses instead of skipping them.
        full_list: Add the full result list as ``results``; rows with different lists are then not
            merged. Accepts a boolean, or Y or N as on a ticket. When empty, it is enabled for
            ``missed_district`` only.
    """

    start: str
    end: str
    env: str = PRODUCTION
    logtype: str = ""
    owner_no: str = ""
    shop_no: str = ""
    shop_pattern: str = ""
    neighborhood_cd: str = ""
    neighborhood_nm: str = ""
    category_cd: str = ""
    category_nm: str = ""
    hour_band: bool = False
    keep_empty: bool = False
    full_list: bool | str = ""

    def held_to(self, menu: FormMenu) -> AuditForm:
        """Return a copy with the menu's defaults applied; raise ValueError on an invalid choice."""
        full_list_flag = {True: "Y", False: "N"}.get(self.full_list, self.full_list)
        return replace(
            self,
            env=menu.choose("env", self.env),
            logtype=menu.choose("logtype", self.logtype),
            full_list=menu.choose("full_list", full_list_flag),
        )

    def requests(self, log: DataFrame, default_logtype: str) -> DataFrame:
        """Filter the log to the form's traffic and window, adding ``local_ts`` and ``results``."""
        validated_form = self.held_to(FormMenu.of_any_traffic(default_logtype))
        filtered_log = filter_traffic(
            log, validated_form.logtype, env=validated_form.env
        )
        filtered_log = filter_by_time_window(
            filtered_log, TimeWindow.parse(self.start, self.end), self.hour_band
        )
        if not self.keep_empty:
            filtered_log = filtered_log.filter(has_results())
        return with_local_timestamp(filtered_log).withColumn(
            "results", F.col("resultshops")
        )

    def chosen_shops(self, shops: DataFrame) -> DataFrame:
        """Return the shops that match the owner and shop filters."""
        validate_pattern(shops.sparkSession, "shop number", self.shop_pattern)
        return shops.filter(
            equals_if_provided(F.col("shop_owner_no"), self.owner_no)
            & equals_if_provided(F.col("shop_no"), self.shop_no)
            & matches(F.col("shop_no"), self.shop_pattern)
        )

    def accepts(self, *filter_names: str) -> Column:
        """Build a predicate that applies each named filter to the column of the same name."""
        condition = F.lit(True)
        for name in filter_names:
            condition &= equals_if_provided(F.col(name), getattr(self, name))
        return condition

    @property
    def narrows_shops(self) -> bool:
        """Whether the form selects a subset of shops, so that most requests can be filtered out."""
        return any((self.owner_no, self.shop_no, self.shop_pattern, self.category_nm))

    @property
    def list_column(self) -> list[str]:
        """The result list's output column if ``full_list`` is enabled, otherwise an empty list."""
        return ["results"] if self.full_list in (True, "Y") else []


ALL_TIME = AuditForm("0001-01-02 00:00:00", "9999-12-30 23:59:59")


@dataclass(frozen=True)
class _Patterns:
    """Base class for unanchored regex filters. An empty pattern matches any non-null value."""

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows where every pattern matches the column of the same name."""
        for name, pattern in asdict(self).items():
            validate_pattern(df.sparkSession, name, pattern)
            df = df.filter(matches(F.col(name), pattern))
        return df


@dataclass(frozen=True)
class ShopPatterns(_Patterns):
    """Regular expressions for a shop's owner, number and name."""

    shop_owner_no: str = ""
    shop_no: str = ""
    shop_nm: str = ""


@dataclass(frozen=True)
class PlacePatterns(_Patterns):
    """Regular expressions for the code and the name of a shop's neighborhood and category."""

    neighborhood_cd: str = ""
    neighborhood_nm: str = ""
    category_cd: str = ""
    category_nm: str = ""
