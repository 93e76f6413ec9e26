"""Audit requests against the shops eligible to appear in them, as pairs or aggregate counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.functions.documents import contains_only_shop
from listinglens.operators.counts import count_requests, sum_requests
from listinglens.operators.pairing import RequestShopJoin, CandidateShops
from listinglens.operators.verdicts import (
    merge_tied_requests,
    pre_merge_skewed_ties,
    verdicts,
)
from listinglens.session import meanwhile
from listinglens.sources.workspace import materialize, materialize_with_sums
from listinglens.vocabulary import NO_RANK, NOT_SHOWN


@dataclass(frozen=True)
class Audit:
    """Evaluate each request against the shops that match it on the ``shared`` join keys.

    Requests have ``local_ts``, ``neighborhood_cd``, ``shop_ids`` and any additional merge keys.
    Shops have a unique ``shop_no``. Only :meth:`pairing` expands to every request-shop pair.

    Requests are passed as a callable so that their plan can be built while shops are materialized.
    """

    plan_requests: Callable[[], DataFrame]
    shops: DataFrame
    shared: Sequence[str]

    def pairing(self) -> RequestShopJoin:
        spark = self.shops.sparkSession
        with meanwhile(
            spark, lambda: CandidateShops.of(self.shops, self.shared)
        ) as shops_future:
            requests = self.plan_requests()
        return shops_future.result().paired_with(requests).merging_ties()

    def sizes(self, *by: str) -> DataFrame:
        """Count distinct ``requests`` per shop and ``by`` columns, before merging ties."""
        return self._requests_per_shop(self.plan_requests().distinct(), *by)

    def verdict_counts(self, *by: str) -> DataFrame:
        """Count merged ``requests`` per shop, ``shown`` and ``by`` (rank, detail or ``alone``).

        ``alone`` is true when the result list contained only that shop. Only listed shops are
        counted directly; a shop's misses are derived by subtracting from its segment's total.
        """
        requests = merge_tied_requests(
            pre_merge_skewed_ties(
                *materialize_with_sums(self.plan_requests(), F.lit(1))
            )
        )
        shop_keys = ["shop_no", *self.shared]
        exploded = requests.withColumn(
            "shop_no", F.explode(F.array_distinct("shop_ids"))
        )
        exploded = exploded.withColumn(
            "alone", contains_only_shop(F.col("shop_ids"), F.col("shop_no"))
        )
        shown = count_requests(verdicts(exploded), *shop_keys, "shown", *by)
        columns = ["shop_no", "shown", *by, "requests"]
        shown = materialize(
            shown.join(self.shops, shop_keys, "left_semi").select(columns)
        )

        signed_counts = self._requests_per_shop(requests).union(
            shown.select("shop_no", -shown.requests)
        )
        missed = sum_requests(signed_counts, ["shop_no"]).filter(F.col("requests") > 0)
        miss_defaults = {
            "shown": NOT_SHOWN,
            "rank": NO_RANK,
            "detail": None,
            "alone": False,
        }
        missed = missed.withColumns(
            {name: F.lit(value) for name, value in miss_defaults.items()}
        )
        return shown.union(missed.select(columns))

    def _requests_per_shop(self, requests: DataFrame, *by: str) -> DataFrame:
        counts = materialize(count_requests(requests, *self.shared, *by))
        shops = materialize(self.shops.select("shop_no", *self.shared))
        return counts.join(shops, list(self.shared)).select("shop_no", *by, "requests")
