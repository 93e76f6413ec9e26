"""Labels, titles and region maps used in reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglens.vocabulary import FAMILY_SUFFIXES, SERVICE_TITLES

REGION_LEVELS = ("province", "district", "neighborhood")


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none is."""
    return F.coalesce(*(F.when(condition, label) for label, condition in cases.items()))


def relabel(
    value: Column, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map ``value`` to its label. Unmapped values become ``default`` if given, or pass through."""
    branches = (F.when(value == raw, label) for raw, label in labels.items())
    return F.coalesce(*branches, value if default is None else F.lit(default))


def service_title(servicetype: Column) -> Column:
    """Return a service's display name, or an empty string for unknown and null services."""
    return relabel(servicetype, SERVICE_TITLES, default="")


def request_family(logtype: Column) -> Column:
    """Map a logtype to Listing, Search or Curation by suffix. Other logtypes pass through."""
    return F.coalesce(_family_by_suffix(logtype), logtype)


def listing_or_search(logtype: Column) -> Column:
    """Return Listing if the logtype has a listing suffix, otherwise Search. Nulls stay null."""
    return first_matching_label(
        {
            "Listing": _family_by_suffix(logtype) == "Listing",
            "Search": logtype.isNotNull(),
        }
    )


def family_title(service: Column, family: Column) -> Column:
    """Return ``<service> <family>``, or null if the family is null."""
    return F.concat(service, F.lit(" "), family)


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, or as ``n/a`` if null."""
    return F.coalesce(F.format_number(count, 0), F.lit("n/a"))


def region_by_level(province: Column, district: Column, neighborhood: Column) -> Column:
    """Build a map from region level to region code, keeping null codes."""
    return F.map_from_arrays(
        F.lit(list(REGION_LEVELS)), F.array(province, district, neighborhood)
    )


def region_by_name() -> Column:
    """Build a map from region name to region code for a row with region columns.

    Map keys must be unique and non-null, so null names are skipped. If two levels share a name,
    such as a district and its province, the higher level takes precedence.
    """
    entries, parent_names = [], []
    for level in REGION_LEVELS:
        name = F.col(f"{level}_nm")
        is_valid_key = name.isNotNull()
        for parent_name in parent_names:
            is_valid_key &= ~name.eqNullSafe(parent_name)
        entry = F.struct(name.alias("name"), F.col(f"{level}_cd").alias("code"))
        entries.append(F.array_repeat(entry, is_valid_key.cast("int")))
        parent_names.append(name)
    # Filtering a single array of entries would need a lambda, which Spark codegen does not support.
    return F.map_from_entries(F.concat(*entries))


def _family_by_suffix(logtype: Column) -> Column:
    return first_matching_label(
        {
            family: logtype.endswith(suffix) & (logtype != suffix)
            for suffix, family in FAMILY_SUFFIXES.items()
        }
    )
