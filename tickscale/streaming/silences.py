"""Alerts for instruments that stop quoting, whose trend states then go stale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscale.functions.codecs import quote_fields
from tickscale.session import job_dir, table_path
from tickscale.streaming.jobs import DELIVERY_SCHEMA, distinct_deliveries, latest_version, replay, run, write_once

MINUTE = 60_000_000
SILENT_MINUTES = 30
HEARD = ["instrument", "last_seq", "silent_since", "raised_at"]


def minute_of(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(MINUTE))


def first_after(limits: DataFrame, clock: DataFrame) -> DataFrame:
    """For each ``limit``, the first ``delivered`` of ``clock`` above it; limits that the clock hasn't passed are left out.

    The first is looked for within the limit's own minute, then among the
    firsts of later minutes, so no task gets the whole clock.
    """
    points = limits.select(F.col("limit").alias("at"), F.lit(None).cast("long").alias("delivered")).unionByName(clock.select(F.col("delivered").alias("at"), "delivered")).distinct()
    placed = points.withColumn("minute", minute_of("at"))
    above = Window.partitionBy("minute").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    near = placed.withColumn("same_minute", F.min("delivered").over(above)).where("delivered is null")
    minutes = placed.groupBy("minute").agg(F.min("delivered").alias("first"))
    later = F.min("first").over(Window.orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1))
    found = near.join(minutes.select("minute", later.alias("later")), "minute")
    return found.select(F.col("at").alias("limit"), F.coalesce("same_minute", "later").alias("passed_at")).where("passed_at is not null")


def silences(deliveries: DataFrame, heard: DataFrame | None, minutes: int = SILENT_MINUTES) -> DataFrame:
    """What a batch of deliveries tells about silences: each instrument's last message, and earlier ones that none followed in time.

    ``heard`` holds the last messages before the batch. ``raised_at`` is the
    first delivery, of any instrument, after the limit; ``was_raised`` tells
    whether an earlier batch had it; ``resumed_at`` is when the next message
    came. Messages are first summed up by minute, so a busy instrument stays small.
    """
    good = deliveries.where("not repeated and error is null").withColumn("minute", minute_of("delivered"))
    arrival = F.struct("delivered", "delivery_id", F.col("offset").alias("seq"))
    spoken = good.groupBy(F.col("key").alias("instrument"), "minute").agg(F.min("delivered").alias("first"), F.max(arrival).alias("last"))
    none = F.lit(None).cast("long")
    rows = spoken.select("instrument", "first", F.col("last.seq").alias("last_seq"), F.col("last.delivered").alias("silent_since"), none.alias("raised_at"), F.lit(True).alias("is_new"))
    if heard is not None:
        rows = rows.unionByName(heard.select(*HEARD, F.col("silent_since").alias("first"), F.lit(False).alias("is_new")))
    following = F.lead("first").over(Window.partitionBy("instrument").orderBy("is_new", "first"))
    limit = F.col("silent_since") + minutes * MINUTE
    open_ = rows.withColumn("resumed_at", following).withColumn("limit", limit).where("resumed_at is null or resumed_at > limit")
    passed = first_after(open_.select("limit"), deliveries.select("delivered"))
    return open_.join(passed, "limit", "left").select(
        "instrument", "last_seq", "silent_since", F.coalesce("raised_at", "passed_at").alias("raised_at"), "resumed_at", F.col("raised_at").isNotNull().alias("was_raised")
    )


def silence_writer(deliveries: DataFrame, out_dir: str, checkpoint: str, minutes: int = SILENT_MINUTES):
    """Raise and complete alerts over a stream of deliveries.

    Each batch appends to ``alerts`` below ``out_dir``: an alert as soon as it is
    raised, and again with ``resumed_at`` once the instrument quotes again. The
    last message of every instrument is kept in one small table version per batch.
    """
    spark, heard_dir = deliveries.sparkSession, out_dir + "/heard"
    columns = ["delivery_id", "delivered_at", "kafka_partition", "offset", "key", "msg_time", "time", "bid", "ask", "error"]
    rows = distinct_deliveries(quote_fields(deliveries).select(*columns, F.lit(None).cast("string").alias("value")), repeats=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("delivery_id", "delivered", "key", "offset", "error", "repeated").persist()
        if not batch.isEmpty():
            previous = latest_version(spark, heard_dir, before=batch_id)
            found = silences(batch, spark.read.parquet(previous) if previous else None, minutes).persist()
            write_once(found.where("raised_at is not null and (resumed_at is not null or not was_raised)").drop("was_raised"), out_dir + "/alerts", batch_id)
            found.where("resumed_at is null").select(*HEARD).write.mode("overwrite").parquet(f"{heard_dir}/v{batch_id:012d}")
            found.unpersist()
        batch.unpersist()

    return rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts written so far, one row each; ``resumed_at`` is null while the instrument is silent."""
    schema = "instrument string, last_seq bigint, silent_since bigint, raised_at bigint, resumed_at bigint"
    latest = [F.timestamp_micros(F.max(c)).alias(c) for c in ("silent_since", "raised_at", "resumed_at")]
    return spark.read.schema(schema).parquet(out_dir + "/alerts").groupBy("instrument", "last_seq").agg(*latest)


def quote_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the log of deliveries as a stream for instruments silent for more than half an hour."""
    out = job_dir(spark, "quote_silence_alerts")
    drain = lambda deliveries: run(silence_writer(deliveries, out, out + "/checkpoint"))
    replay(spark, table_path(tables_dir, "quote_deliveries"), DELIVERY_SCHEMA, ["delivered_at", "delivery_id"], drain)
    return read_alerts(spark, out)
