"""Tick columns: the mid price and the validity checks of the detector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")


def mid_expr(bid: Column | str = "bid", ask: Column | str = "ask") -> Column:
    """``(bid + ask) / 2`` in doubles; null when either side is null."""
    bid = F.col(bid) if isinstance(bid, str) else bid
    ask = F.col(ask) if isinstance(ask, str) else ask
    return (bid + ask) / F.lit(2.0)


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite.

    Spark orders NaN above every number, so ``c < inf`` alone would not
    exclude it.
    """
    return c.isNotNull() & ~F.isnan(c) & (c < F.lit(INF)) & (c > F.lit(-INF))


def mid_price(ticks: DataFrame) -> DataFrame:
    """Add ``mid``; NaN and infinities propagate as IEEE arithmetic gives them."""
    return ticks.withColumn("mid", mid_expr())


def tick_reason(bid: Column | str = "bid", ask: Column | str = "ask") -> Column:
    """Why the detector must skip a tick, or null for a valid one.

    The first of ``null_price`` (bid or ask null), ``not_finite`` (the mid is
    NaN or infinite) and ``not_positive`` (the mid is not above 0). A crossed
    book and a time that runs backwards are not reasons.
    """
    bid = F.col(bid) if isinstance(bid, str) else bid
    ask = F.col(ask) if isinstance(ask, str) else ask
    mid = mid_expr(bid, ask)
    return (
        F.when(bid.isNull() | ask.isNull(), F.lit("null_price"))
        .when(~is_finite(mid), F.lit("not_finite"))
        .when(mid <= F.lit(0.0), F.lit("not_positive"))
    )


def is_valid_tick(bid: Column | str = "bid", ask: Column | str = "ask") -> Column:
    """True when a tick has both prices and a finite mid above 0."""
    bid = F.col(bid) if isinstance(bid, str) else bid
    ask = F.col(ask) if isinstance(ask, str) else ask
    mid = mid_expr(bid, ask)
    return bid.isNotNull() & ask.isNotNull() & is_finite(mid) & (mid > F.lit(0.0))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Rows the detector applies, with ``mid``; repeats are not removed here.

    The filter sits directly on the scan, so Parquet skips what it can and
    the shuffle that follows carries valid rows only.
    """
    return ticks.filter(is_valid_tick()).withColumn("mid", mid_expr())


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``(instrument, seq)``; repeated deliveries are identical."""
    return ticks.dropDuplicates(["instrument", "seq"])


def tick_validation(ticks: DataFrame) -> DataFrame:
    """One row per distinct ``(instrument, seq)`` with its copies and skip reason."""
    return ticks.groupBy("instrument", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value(tick_reason()).alias("reason"),
    )
