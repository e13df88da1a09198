"""The nine funnel and spend measures shared by every report.

Each measure is a conditional count or sum over log rows.  Money is stored
in thousandths of a currency unit; it is summed first and divided by 1000
once, so whole-number prices give exact totals independent of row order.
No ratio is computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FUNNEL_COLUMNS = [
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "bids",
    "wins",
    "impressions",
    "clicks",
    "spend",
    "cost",
]


def _c(name: str) -> Column:
    return F.col(name)


def is_impression() -> Column:
    """True for a row that shows an ad."""
    return (_c("requestmode") == 2) & (_c("iseffective") == 1)


def is_click() -> Column:
    """True for a row that clicks an ad."""
    return (_c("requestmode") == 3) & (_c("iseffective") == 1)


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _money(amount: str, cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, _c(amount))), F.lit(0.0)) / F.lit(1000.0)


def funnel_measures() -> list[Column]:
    """Aggregate expressions for the nine measures, aliased by name.

    * raw_requests: requestmode 1 and processnode >= 1
    * valid_requests: requestmode 1 and processnode >= 2
    * ad_requests: requestmode 1 and processnode 3
    * bids: effective, billed and bid
    * wins: effective, billed, won and with an order (a win need not be a bid)
    * impressions: requestmode 2 and effective
    * clicks: requestmode 3 and effective
    * spend, cost: winprice and adpayment of effective, billed, won rows / 1000
    """
    mode, node = _c("requestmode"), _c("processnode")
    effective, billing = _c("iseffective") == 1, _c("isbilling") == 1
    paid = effective & billing & (_c("iswin") == 1)
    return [
        _count((mode == 1) & (node >= 1)).alias("raw_requests"),
        _count((mode == 1) & (node >= 2)).alias("valid_requests"),
        _count((mode == 1) & (node == 3)).alias("ad_requests"),
        _count(effective & billing & (_c("isbid") == 1)).alias("bids"),
        _count(paid & (_c("adorderid") != 0)).alias("wins"),
        _count(is_impression()).alias("impressions"),
        _count(is_click()).alias("clicks"),
        _money("winprice", paid).alias("spend"),
        _money("adpayment", paid).alias("cost"),
    ]


def funnel_partials() -> list[Column]:
    """Additive partial measures: the seven counts and the undivided money sums.

    Partials computed over disjoint slices of the log (for example stream
    batches) combine exactly with :func:`funnel_from_partials`.
    """
    measures = funnel_measures()
    mode_paid = (_c("iseffective") == 1) & (_c("isbilling") == 1) & (_c("iswin") == 1)
    return measures[:7] + [
        F.sum(F.when(mode_paid, _c("winprice"))).alias("spend_milli"),
        F.sum(F.when(mode_paid, _c("adpayment"))).alias("cost_milli"),
    ]


def merged_partials() -> list[Column]:
    """Add up partials from :func:`funnel_partials`, giving partials again."""
    return [F.sum(c).alias(c) for c in [*FUNNEL_COLUMNS[:7], "spend_milli", "cost_milli"]]


def funnel_from_partials() -> list[Column]:
    """Combine partials from :func:`funnel_partials` into the nine measures."""
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in FUNNEL_COLUMNS[:7]]
    money = [
        (F.coalesce(F.sum("spend_milli"), F.lit(0.0)) / F.lit(1000.0)).alias("spend"),
        (F.coalesce(F.sum("cost_milli"), F.lit(0.0)) / F.lit(1000.0)).alias("cost"),
    ]
    return counts + money
