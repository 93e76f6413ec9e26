"""Region, category and shop dimensions, and the joins that enrich requests with them."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens import vocabulary
from listinglens.operators.requests import with_parsed_body_fields
from listinglens.session import meanwhile

# The code table's row count is checked against this limit before broadcasting derived tables.
MAX_BROADCAST_CODES = 500_000

REGION_COLUMNS = (
    "neighborhood_cd",
    "neighborhood_nm",
    "district_cd",
    "district_nm",
    "province_cd",
    "province_nm",
)

# Shops in the same district and category compete for the same requests.
SEGMENT_KEYS = ("district_cd", "category_cd")

_REGION_LEVEL_CTES = f"""
    WITH neighborhood AS (
        SELECT det_cd AS neighborhood_cd, cd_nm AS neighborhood_nm,
            use_yn = 'Y' AS neighborhood_active, count(*) AS neighborhood_copies,
            ref_1 AS province_cd, ref_2 AS district_cd
        FROM {{codes}} WHERE main_cd = '{vocabulary.NEIGHBORHOOD_CODE_GROUP}' GROUP BY ALL
    ),
    district AS (
        SELECT det_cd AS district_cd, cd_nm AS district_nm,
            use_yn = 'Y' AS district_active, count(*) AS district_copies, ref_1 AS district_parent
        FROM {{codes}} WHERE main_cd = '{vocabulary.DISTRICT_CODE_GROUP}' GROUP BY ALL
    ),
    province AS (
        SELECT det_cd AS province_cd, cd_nm AS province_nm, use_yn = 'Y' AS province_active,
            count(*) AS province_copies, ref_9 = 'Y' AS province_visible
        FROM {{codes}} WHERE main_cd = '{vocabulary.PROVINCE_CODE_GROUP}' GROUP BY ALL
    )
"""
_PARENT_JOINS = (
    "LEFT JOIN district USING (district_cd) LEFT JOIN province USING (province_cd)"
)
_REGION_TREE_SQL = f"{_REGION_LEVEL_CTES} SELECT * FROM neighborhood {_PARENT_JOINS}"
_REQUEST_REGIONS_SQL = f"""
    {_REGION_LEVEL_CTES} SELECT /*+ BROADCAST(neighborhood, district, province) */ *
    FROM {{requests}} JOIN neighborhood USING (neighborhood_cd) {_PARENT_JOINS}
"""


class RegionRule(Enum):
    """SQL predicates on the region tree that an active neighborhood's parents must satisfy."""

    BY_PROVINCE = "province_active AND province_visible"
    BY_DISTRICT = (
        f"district_active AND district_cd <> '{vocabulary.PLACEHOLDER_DISTRICT}'"
    )
    LOOSE_CHAIN = "district_active AND province_active"
    STRICT_CHAIN = (
        f"{LOOSE_CHAIN} AND province_visible AND district_parent = province_cd"
    )

    def accepts(self) -> Column:
        """Return the filter predicate for :func:`region_tree`; null where a parent is missing."""
        return F.expr(f"neighborhood_active AND {self.value}")

    def copies(self) -> Column:
        """Return ``region_copies``, the product of the row counts at each level the rule uses."""
        copies = F.col("neighborhood_copies")
        if self is not RegionRule.BY_PROVINCE:
            copies *= F.col("district_copies")
        if self is not RegionRule.BY_DISTRICT:
            copies *= F.col("province_copies")
        return copies.alias("region_copies")


def is_yes(flag: str) -> Column:
    """Check whether a flag column is exactly Y. The result is never null."""
    return F.col(flag).eqNullSafe("Y")


def code_list(codes: DataFrame, code_group: str) -> DataFrame:
    """Return a code group's distinct rows, with each row's occurrence count in ``copies``."""
    rows = codes.filter(F.col("main_cd") == code_group)
    return rows.sparkSession.sql(
        "SELECT *, count(*) AS copies FROM {rows} GROUP BY ALL", rows=rows
    )


def categories(codes: DataFrame, either_flag: bool = False) -> DataFrame:
    """Return active categories. ``either_flag`` also includes those with only ``ref_13`` set."""
    is_active = is_yes("use_yn") | is_yes("ref_13") if either_flag else is_yes("use_yn")
    rows = code_list(codes, vocabulary.CATEGORY_CODE_GROUP).filter(is_active)
    return rows.select(
        F.col("det_cd").alias("category_cd"),
        F.col("cd_nm").alias("category_nm"),
        "copies",
    )


def region_tree(codes: DataFrame) -> DataFrame:
    """Return every neighborhood, left-joined to its district and province."""
    return codes.sparkSession.sql(_REGION_TREE_SQL, codes=codes)


def regions(codes: DataFrame, rule: RegionRule) -> DataFrame:
    """Return the deduplicated neighborhoods that satisfy ``rule``.

    ``region_copies`` is the number of rows a plain join of the rule's code groups would produce,
    for reports in which duplicate code rows fan out.
    """
    return (
        region_tree(codes).filter(rule.accepts()).select(*REGION_COLUMNS, rule.copies())
    )


def join_regions(
    requests: DataFrame,
    codes: DataFrame,
    rule: RegionRule = RegionRule.STRICT_CHAIN,
    how: str = "inner",
) -> DataFrame:
    """Join the user's regions to log rows on ``neighborhood_cd``.

    Spark overestimates the size of the joined region tree and would shuffle the log by
    neighborhood. The tree has at most one row per code, so it is broadcast if the code table is
    small. Inner joins broadcast each level separately so that no broadcast waits for another.
    Larger code tables use a regular join, where adaptive execution splits skewed neighborhoods.
    """
    coalesced_codes = codes.coalesce(1)
    with meanwhile(
        codes.sparkSession, coalesced_codes.limit(MAX_BROADCAST_CODES + 1).count
    ) as count_future:
        broadcast_joined = _broadcast_join_regions(requests, coalesced_codes, rule, how)
    if count_future.result() <= MAX_BROADCAST_CODES:
        return broadcast_joined
    return requests.join(regions(codes, rule), "neighborhood_cd", how)


def _broadcast_join_regions(
    requests: DataFrame, codes: DataFrame, rule: RegionRule, how: str
) -> DataFrame:
    if how != "inner":
        return requests.join(F.broadcast(regions(codes, rule)), "neighborhood_cd", how)
    joined = requests.sparkSession.sql(
        _REQUEST_REGIONS_SQL, requests=requests, codes=codes
    )
    columns = dict.fromkeys(["neighborhood_cd", *requests.columns, *REGION_COLUMNS])
    return joined.filter(rule.accepts()).select(*columns, rule.copies())


def with_segment(log: DataFrame, codes: DataFrame, *fields: str) -> DataFrame:
    """Return requests with a category and a ``STRICT_CHAIN`` neighborhood, joined to regions."""
    requests = with_parsed_body_fields(log, "neighborhood_cd", "category_cd", *fields)
    return join_regions(requests.filter(F.col("category_cd").isNotNull()), codes)


def active_shops(shops: DataFrame) -> DataFrame:
    """Return the shops that are in use and not blocked."""
    return shops.filter((F.col("use_yn") == "Y") & (F.col("block_yn") == "N"))


def active_shops_with_segment(shops: DataFrame) -> DataFrame:
    """Return active shops with district and category columns named to match the requests."""
    segment_columns = {"district_cd": F.col("rgn2_cd"), "category_cd": F.col("ct_cd")}
    return active_shops(shops).withColumns(segment_columns)


def eligible_shops(shops: DataFrame, codes: DataFrame) -> DataFrame:
    """Return active shops in an active category. Each is eligible for its segment's requests."""
    return active_shops_with_segment(shops).join(categories(codes), "category_cd")
