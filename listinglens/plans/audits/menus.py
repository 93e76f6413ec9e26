"""Allowed form values per audit. Unvalidated, a wrong value would look like a lack of demand."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglens.functions.labels import first_matching_label
from listinglens.functions.text import is_provided
from listinglens.vocabulary import (
    COURIER_LISTING,
    ENVIRONMENTS,
    LOGTYPES,
    MARKET_FRANCHISE_LISTING,
    MARKET_LISTING,
)


@dataclass(frozen=True)
class FormMenu:
    """Allowed values for three form fields. The first value of each is its default."""

    env: tuple[str, ...] = ENVIRONMENTS
    logtype: tuple[str, ...] = LOGTYPES
    full_list: tuple[str, ...] = ("N", "Y")

    @classmethod
    def of_any_traffic(cls, default_logtype: str) -> FormMenu:
        return cls(logtype=tuple(dict.fromkeys((default_logtype, *LOGTYPES))))

    def choose(self, field: str, choice: str | None) -> str:
        """Validate and return the choice, or the default if empty. Case and whitespace matter."""
        allowed_values = getattr(self, field)
        if choice and choice not in allowed_values:
            raise ValueError(
                f"{field} is {choice!r}; choose from {', '.join(allowed_values)}"
            )
        return choice or allowed_values[0]

    def choices(self) -> dict[str, Column]:
        """Return the three ticket columns, with null and empty values replaced by the defaults."""
        return {
            field: F.when(is_provided(F.col(field)), F.col(field)).otherwise(
                allowed_values[0]
            )
            for field, allowed_values in asdict(self).items()
        }

    def refusal(self) -> Column:
        """Return ``bad_<field>`` for a ticket's first invalid choice, or null if all are valid."""
        choices = self.choices().items()
        return first_matching_label(
            {
                f"bad_{field}": ~choice.isin(*getattr(self, field))
                for field, choice in choices
            }
        )


_ALL_LISTING_LOGTYPES = (MARKET_LISTING, MARKET_FRANCHISE_LISTING, COURIER_LISTING)
_OWNER_LISTING_LOGTYPES = (MARKET_FRANCHISE_LISTING, COURIER_LISTING)

FORM_MENUS = {
    "exposure_district": FormMenu(logtype=(MARKET_LISTING, COURIER_LISTING)),
    "missed_district": FormMenu(logtype=_ALL_LISTING_LOGTYPES, full_list=("Y", "N")),
    "exposure_detail": FormMenu(logtype=_ALL_LISTING_LOGTYPES),
    "exposure_any_region": FormMenu(logtype=_OWNER_LISTING_LOGTYPES),
    "missed_any_region": FormMenu(logtype=_OWNER_LISTING_LOGTYPES),
}
