"""What reversals are worth to a trader: returns after the spread, and the book at the moment of a reversal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscale.functions.codecs import quote_fields
from tickscale.functions.scales import ladder_scales, scales_array
from tickscale.functions.ticks import distinct_ticks, mid_expr, valid_ticks
from tickscale.operators.changes import ORDER_CHUNK, SERIES, utc_day, with_previous
from tickscale.operators.scan import overshoot_scan
from tickscale.plans.history import history_inputs
from tickscale.plans.quotes import quotes_table
from tickscale.session import job_dir
from tickscale.sources.tables import read_scale_sets, write_table


def trades_of(events: DataFrame) -> DataFrame:
    """One trade per trend between two reversals: ``instrument, scale, open_seq, open_time, close_seq, close_time, pnl_pct``.

    ``events`` are stored directional changes with the ``bid`` and ``ask`` of
    their tick. A trade follows the trend from the event that starts it to the
    next one and pays the spread at both ends; the trend that a series opens
    with is not traded.
    """
    rows = with_previous(events, ["seq", "time", "direction", "bid", "ask", "price", "is_initial"])
    opened = F.col("_prev")
    gain = F.when(opened["direction"] == 1, F.col("bid") - opened["ask"]).otherwise(opened["bid"] - F.col("ask"))
    return rows.where(~opened["is_initial"]).select(
        *SERIES,
        opened["seq"].alias("open_seq"),
        opened["time"].alias("open_time"),
        F.col("seq").alias("close_seq"),
        F.col("time").alias("close_time"),
        (F.lit(100) * gain / opened["price"]).alias("pnl_pct"),
    )


def trade_summary(trades: DataFrame, chunk: int = ORDER_CHUNK) -> DataFrame:
    """Per series: number of trades and wins, total, worst trade and largest drawdown of the running total.

    The running total is followed within ranges of ``open_seq``, so that a busy
    series spreads over many tasks; a range is then summed up by its total, its
    highest and lowest point and its own drawdown, and the ranges are combined.
    """
    ranged = trades.withColumn("range", F.floor(F.col("open_seq") / chunk))
    so_far = Window.partitionBy(*SERIES, "range").orderBy("open_seq").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.withColumn("running", F.sum("pnl_pct").over(so_far)).withColumn("peak", F.max("running").over(so_far))
    ranges = running.groupBy(*SERIES, "range").agg(
        F.count("*").alias("trades"),
        F.count_if(F.col("pnl_pct") > 0).alias("wins"),
        F.sum("pnl_pct").alias("total"),
        F.min("pnl_pct").alias("worst"),
        F.max("running").alias("high"),
        F.min("running").alias("low"),
        F.max(F.col("peak") - F.col("running")).alias("fall"),
    )
    before = Window.partitionBy(*SERIES).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("start", F.coalesce(F.sum("total").over(before), F.lit(0.0)))
    peak = F.greatest(F.lit(0.0), F.max(F.col("start") + F.col("high")).over(before))
    falls = placed.withColumn("fall", F.greatest("fall", peak - F.col("start") - F.col("low")))
    return falls.groupBy(*SERIES).agg(
        F.sum("trades").alias("trades"),
        F.sum("wins").alias("wins"),
        F.sum("total").alias("total_pct"),
        F.min("worst").alias("worst_pct"),
        F.max("fall").alias("max_drawdown_pct"),
    )


def traded_reversals(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The events of the tick history with their prices, and the trades between them, both stored below ``out``."""
    ticks, scales = history_inputs(spark, tables_dir)
    prices = distinct_ticks(valid_ticks(ticks)).select("instrument", "seq", "bid", "ask")
    events = write_table(overshoot_scan(ticks, scales, emit="events").join(prices, ["instrument", "seq"]), out + "/events")
    return events, write_table(trades_of(events), out + "/trades")


def reversal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade every reversal of the tick history with its trend; writes all trades and returns each series' result."""
    events, trades = traded_reversals(spark, tables_dir, job_dir(spark, "reversal_backtest"))
    summary = trade_summary(trades)
    counts = {name: F.coalesce(name, F.lit(0)).alias(name) for name in ("trades", "wins")}
    joined = events.where("is_initial").select(*SERIES).join(summary, list(SERIES), "left")
    return joined.select(*[counts.get(name, F.col(name)) for name in summary.columns])


def monday(time: str) -> Column:
    """The Monday of a timestamp's week, in UTC."""
    day = F.unix_date(utc_day(time))
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def chosen_scales(trades: DataFrame, tie: float = 1e-9) -> DataFrame:
    """Each week, the scale whose earlier trades of an instrument earned most, and how its trades of that week did.

    A trade is known once it is closed, so only those closed before the week
    began count for the choice. Totals within ``tie`` of the highest are equal,
    and the largest of their scales is taken. Running totals are kept by week, so
    the work after one pass over the trades is small.
    """
    earned = F.count("*").alias("trades"), F.sum("pnl_pct").alias("pnl_pct")
    closed = trades.groupBy(*SERIES, monday("close_time").alias("week")).agg(*earned)
    opened = trades.groupBy(*SERIES, monday("open_time").alias("week")).agg(*earned)
    asked = opened.select("instrument", "week").distinct().join(trades.select(*SERIES).distinct(), "instrument")
    known = closed.withColumn("asked", F.lit(False)).unionByName(asked.withColumns({"trades": F.lit(0).cast("long"), "pnl_pct": F.lit(0.0), "asked": F.lit(True)}))
    before = Window.partitionBy(*SERIES).orderBy(F.unix_date("week")).rangeBetween(Window.unboundedPreceding, -1)
    past = known.select(*SERIES, "week", "asked", F.sum("trades").over(before).alias("past_trades"), F.sum("pnl_pct").over(before).alias("past_pct"))
    past = past.where("asked and past_trades > 0")
    best = F.max("past_pct").over(Window.partitionBy("instrument", "week"))
    tied = past.withColumn("best", best).where(F.col("past_pct") >= F.col("best") - tie)
    choice = tied.groupBy("instrument", "week").agg(F.max_by(F.struct("scale", "past_trades", "past_pct"), "scale").alias("chosen"))
    made = choice.select("instrument", "week", "chosen.*").join(opened, [*SERIES, "week"], "left")
    return made.select("instrument", "week", "scale", "past_trades", "past_pct", F.coalesce("trades", F.lit(0)).alias("trades"), F.coalesce("pnl_pct", F.lit(0.0)).alias("pnl_pct"))


def walk_forward_scales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and week, the scale that traded best before, and its result in that week."""
    return chosen_scales(traded_reversals(spark, tables_dir, job_dir(spark, "walk_forward_scales"))[1])


def liquidity_at_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, mean book depth and spread of all live quotes and of those at which it reversed."""
    depth = lambda side: F.aggregate(side, F.lit(0.0), lambda total, level: total + level["liquidity"])
    good = quote_fields(quotes_table(spark, tables_dir)).where("error is null")
    books = good.select(
        F.col("key").alias("instrument"),
        F.col("offset").alias("seq"),
        "time",
        "bid",
        "ask",
        (depth("bids") + depth("asks")).alias("depth"),
        (F.lit(10000) * (F.col("ask") - F.col("bid")) / mid_expr()).alias("spread_bp"),
    ).dropDuplicates(["instrument", "seq"])
    books = write_table(books, job_dir(spark, "liquidity_at_reversals") + "/books")
    scales = ladder_scales(read_scale_sets(spark, tables_dir))
    reversals = overshoot_scan(books, scales, emit="events").where("not is_initial").select(*SERIES, "seq")
    at_reversals = reversals.join(books.select("instrument", "seq", "depth", "spread_bp"), ["instrument", "seq"]).groupBy(*SERIES).agg(
        F.count("*").alias("n"), F.avg("depth").alias("reversal_depth"), F.avg("spread_bp").alias("reversal_spread_bp")
    )
    overall = books.groupBy("instrument").agg(
        F.count("*").alias("quotes"), F.avg("depth").alias("mean_depth"), F.avg("spread_bp").alias("mean_spread_bp")
    )
    series = overall.select("instrument", F.explode(scales_array(scales)).alias("scale"), "quotes", "mean_depth", "mean_spread_bp")
    return series.join(at_reversals, list(SERIES), "left").select(
        *series.columns, F.coalesce("n", F.lit(0)).alias("reversals"), "reversal_depth", "reversal_spread_bp"
    )
