"""What to expect of a series: how long a new detector misleads, who reverses after whom, and the risk of a reversal."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscale.functions.scales import scales_array
from tickscale.functions.ticks import valid_ticks
from tickscale.operators import comparisons
from tickscale.operators.changes import SERIES, utc_day
from tickscale.operators.scan import PIECE, Scan, overshoot_scan
from tickscale.plans.history import history_inputs
from tickscale.session import job_dir
from tickscale.sources.tables import write_table

cloudpickle.register_pickle_by_value(comparisons)

# ---------------------------------------------------------------- cold starts

RUN = "day bigint, start_seq bigint, scale double, direction bigint, prev_ext double, ext double, ticks bigint, wrong bigint"
RUN_DDL = f"instrument string, {RUN}, number bigint, agree_seq bigint, done boolean"
# Pieces of an instrument's ticks that one task follows cold runs through at first, and the growth from round to round.
CHAIN_PIECES, CHAIN_GROWTH = 4, 4


def cold_starts(ticks: DataFrame, scales, chain_pieces: int = CHAIN_PIECES, **scan_options) -> DataFrame:
    """For a detector started afresh on each day: when its state first equals that of one that has run all along.

    ``wrong_reversals`` counts the reversals that only one of the two saw until
    then. Most runs agree within the piece of ticks they start in. The others are
    carried on through longer and longer chains of pieces, side by side for all
    instruments and chains, so even a run that never agrees takes few rounds.
    """
    scan = Scan(ticks, scales, **scan_options)
    order = Window.partitionBy("instrument").orderBy("first_seq")
    placed = scan.states.select(*PIECE, "start", (F.row_number().over(order) - 1).cast("long").alias("number"), F.lead("first_seq").over(order).isNull().alias("is_last"))
    states = write_table(placed, scan.folder + "/numbered")
    pieces = scan.ticks.join(states, PIECE)
    days = pieces.select("instrument", "number", "seqs", "times").mapInArrow(comparisons.day_starts, "instrument string, number bigint, day bigint, start_seq bigint")
    first = days.groupBy("instrument", "day").agg(F.min_by("number", "start_seq").alias("number"), F.min("start_seq").alias("start_seq"))
    fresh = {"direction": F.lit(0).cast("long"), "prev_ext": F.lit(0.0), "ext": F.lit(0.0), "ticks": F.lit(0).cast("long"), "wrong": F.lit(0).cast("long")}
    runs = first.withColumn("scale", F.explode(scales_array(scales))).withColumns(fresh)
    fields, finished = [x.split()[0] for x in RUN.split(", ")], []
    follow = partial(comparisons.followed_runs, names=[x.split()[0] for x in RUN_DDL.split(", ")])
    while True:
        chain = F.floor(F.col("number") / chain_pieces).alias("chain")
        entering = runs.groupBy("instrument", "number").agg(F.collect_list(F.struct(*fields)).alias("runs"))
        since = entering.groupBy("instrument", chain).agg(F.min("number").alias("since"))
        work = pieces.select("*", chain).join(since, ["instrument", "chain"]).where("number >= since").join(entering, ["instrument", "number"], "left")
        # With a number of its own, since Spark would put the few rows, which are long work, into one or two tasks.
        dealt = work.repartition(scan.parts, "instrument", "chain").sortWithinPartitions("instrument", "chain", "number")
        found = write_table(dealt.mapInArrow(follow, RUN_DDL), f"{scan.folder}/cold-{chain_pieces}")
        finished.append(found.where("done"))
        runs = found.where("not done")
        if runs.isEmpty():
            break
        chain_pieces *= CHAIN_GROWTH
    done = finished[0]
    for more in finished[1:]:
        done = done.unionByName(more)
    warmup = F.when(F.col("agree_seq").isNotNull(), F.col("ticks"))
    day = F.date_from_unix_date(F.col("day").cast("int"))
    return done.select(*SERIES, day.alias("day"), "start_seq", "agree_seq", warmup.alias("warmup_ticks"), F.col("wrong").alias("wrong_reversals"))


def cold_start_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much history a detector without stored state needs, for every series and day of the tick history."""
    return cold_starts(*history_inputs(spark, tables_dir))


# ---------------------------------------------------------------- followers

FOLLOW_SECONDS = 3600
# Events are compared within spans of time and groups of instruments, which bound what a task holds at once.
SPAN_MICROS, GROUP_INSTRUMENTS = 6 * 3600 * 1_000_000, 64
PAIR_DDL = "leader string, follower string, scale double, followed bigint, preceded bigint, same_direction bigint, delay bigint"


def followers(reversals: DataFrame, seconds: int = FOLLOW_SECONDS, group_instruments: int = GROUP_INSTRUMENTS) -> DataFrame:
    """Per pair of instruments and scale: how often the follower reversed within ``seconds`` after the leader, and before it.

    ``reversals`` is a stored table with ``instrument, scale, seq, time,
    direction``. Only counts per pair leave a span of time.
    """
    horizon = seconds * 1_000_000
    groups = -(-reversals.select("instrument").distinct().count() // group_instruments) or 1
    group = F.pmod(F.xxhash64("instrument"), F.lit(groups))
    events = reversals.select("instrument", "scale", "seq", F.unix_micros("time").alias("time"), "direction", group.alias("group"))
    span = lambda time: F.floor(time / F.lit(SPAN_MICROS))
    packed = lambda name: F.collect_list(F.struct("instrument", "time", "seq", "direction")).alias(name)
    leading = events.groupBy("scale", span(F.col("time")).alias("span"), "group").agg(packed("leaders")).drop("group")
    near = F.explode(F.sequence(span(F.col("time") - horizon), span(F.col("time") + horizon))).alias("span")
    following = events.select("*", near).groupBy("scale", "span", "group").agg(packed("followers")).drop("group")
    count = partial(comparisons.follower_counts, horizon=horizon, names=[x.split()[0] for x in PAIR_DDL.split(", ")])
    pairs = leading.join(following, ["scale", "span"]).mapInArrow(count, PAIR_DDL)
    sums = pairs.groupBy("leader", "follower", "scale").agg(*[F.sum(c).alias(c) for c in ("followed", "preceded", "same_direction", "delay")])
    own = reversals.groupBy(F.col("instrument").alias("leader"), "scale").agg(F.count("*").alias("reversals"))
    delay = F.when(F.col("followed") > 0, F.col("delay") / F.col("followed") / 1e6)
    return sums.join(own, ["leader", "scale"]).select("leader", "follower", "scale", "reversals", "followed", "preceded", "same_direction", delay.alias("mean_delay_s"))


def reversal_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which instruments tend to reverse within an hour after another one, over the tick history."""
    found = overshoot_scan(*history_inputs(spark, tables_dir), emit="events").where("not is_initial").select(*SERIES, "seq", "time", "direction")
    return followers(write_table(found, job_dir(spark, "reversal_followers") + "/reversals"))


# ---------------------------------------------------------------- risk of a reversal

# Days of history before the first forecast, and how many cases' worth of trust a forecast puts in the overall share.
LEARNING_DAYS, PRIOR_CASES = 20, 3.0
# Classes of distance for each mean daily range, and the farthest class.
RANGE_PARTS, FARTHEST = 8, 40


def in_order_of_time(ticks: DataFrame) -> DataFrame:
    """The last valid tick at each time, numbered by time instead of arrival: late ticks take their place, so nothing depends on ticks of later days."""
    last = valid_ticks(ticks).groupBy("instrument", "time").agg(F.max_by(F.struct("bid", "ask"), "seq").alias("quote"))
    return last.select("instrument", F.unix_micros("time").alias("seq"), "time", "quote.*")


def standing(mean_range) -> list:
    """Where a series stands before a day: whether its price is past the prices at which it would reverse, whether there are any, and the distance.

    A series reverses when its price has left the extremum by more than the scale
    but not passed the extremum before it. The distance to these prices is given
    in parts of the instrument's mean daily range.
    """
    away = lambda price: F.lit(100) * F.col("direction") * (F.col("ext") - F.col(price)) / F.col("ext")
    past, possible = away("price") >= F.col("scale"), away("prev_ext") > F.col("scale")
    distance = F.when(past, F.greatest(away("price") - F.greatest(away("prev_ext"), "scale"), F.lit(0.0))).otherwise(F.col("scale") - away("price"))
    parts = F.floor(F.lit(RANGE_PARTS) * distance / F.greatest(mean_range, F.lit(1e-9)))
    return [past.alias("past"), possible.alias("possible"), F.least(parts, F.lit(FARTHEST)).alias("distance")]


def reversal_risk(ticks: DataFrame, scales, out_dir: str, learning_days: int = LEARNING_DAYS) -> DataFrame:
    """Before each day, the probability that a series reverses during it, and whether it did.

    The forecast is the share of reversals among all earlier cases, of any series,
    that stood alike before their day (:func:`standing`), drawn towards the overall
    share where there are few. States and ranges come from a history in order of
    time, so ticks of a day or later never change the day's forecast.
    """
    day = utc_day("time").alias("day")
    spread = (F.lit(100) * (F.max("mid") / F.min("mid") - 1)).alias("range")
    active = write_table(valid_ticks(ticks).groupBy("instrument", day).agg(spread, F.min(F.unix_micros("time")).alias("first")), out_dir + "/active_days")
    # One row per day of the history: few, whatever the number of ticks.
    calendar = active.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    known = active.groupBy("instrument").agg(F.min("day").alias("since"), F.min("first").alias("opened")).join(calendar, F.col("day") >= F.col("since"))
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    ranged = known.join(active.select("instrument", "day", "range"), ["instrument", "day"], "left").withColumn("mean_range", F.avg("range").over(earlier.partitionBy("instrument")))
    states = overshoot_scan(in_order_of_time(ticks), scales, emit="daily", event_seq=True)
    state = F.struct("seq", "dc_seq", "direction", "prev_ext", "ext", "price")
    closing = states.groupBy(*SERIES, day).agg(F.max_by(state, "seq").alias("closing"))
    days = ranged.select("instrument", F.explode(scales_array(scales)).alias("scale"), "day", "number", "opened", "mean_range").join(closing, [*SERIES, "day"], "left")
    event = F.col("closing.dc_seq")
    turned = F.coalesce((event > F.col("opened")) & (utc_day(F.timestamp_micros(event)) == F.col("day")), F.lit(False)).cast("long")
    before = F.last("closing", ignorenulls=True).over(earlier.partitionBy(*SERIES))
    cases = days.select(*SERIES, "day", "number", "mean_range", turned.alias("turned"), before.alias("before")).where("before is not null")
    cases = write_table(cases.select("*", "before.*").select(*SERIES, "day", "number", "turned", *standing(F.col("mean_range"))), out_dir + "/cases")
    alike = ["past", "possible", "distance"]
    counts = write_table(cases.groupBy(*alike, "number").agg(F.sum("turned").alias("turned"), F.count("*").alias("cases")), out_dir + "/counts")
    so_far = lambda value, *keys: F.coalesce(F.sum(value).over(earlier.partitionBy(*keys)), F.lit(0))
    overall = counts.groupBy("number").agg(F.sum("turned").alias("turned"), F.sum("cases").alias("cases"))
    usual = overall.select("number", ((so_far("turned") + 0.5) / (so_far("cases") + 1.0)).alias("usual"))
    share = (so_far("turned", *alike) + PRIOR_CASES * F.col("usual")) / (so_far("cases", *alike) + PRIOR_CASES)
    learned = counts.join(usual, "number").select(*alike, "number", share.alias("probability"))
    reversals = overshoot_scan(ticks, scales, emit="events").where("not is_initial").select(*SERIES, day).distinct().withColumn("reversed", F.lit(True))
    forecast = cases.where(F.col("number") > learning_days).join(learned, [*alike, "number"])
    return forecast.join(reversals, [*SERIES, "day"], "left").select(*SERIES, "day", "probability", F.coalesce("reversed", F.lit(False)).alias("reversed"))


def reversal_risk_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every series' reversals for each day of the tick history after the first twenty."""
    return reversal_risk(*history_inputs(spark, tables_dir), job_dir(spark, "reversal_risk"))
