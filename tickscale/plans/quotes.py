"""Batch jobs over the raw quote dump: ingest, quarantine and profiles of the feed.

Repeated deliveries share ``(kafka_partition, offset)`` and are identical,
so the jobs parse first and de-duplicate the small parsed columns: the raw
JSON crosses a shuffle only where a job returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscale.functions.codecs import book_levels, quote_fields
from tickscale.functions.ticks import mid_expr
from tickscale.operators.changes import millis_between, utc_hour
from tickscale.session import job_dir, table_path
from tickscale.sources.tables import read_dchange_messages, read_overshoot_messages, read_quotes

MESSAGE_ID = ["kafka_partition", "offset"]
TICK_COLS = ["instrument", "seq", "time", "bid", "ask"]
# Quantile sketch accuracy: ranks are within n/10000.
QUANTILE_ACCURACY = 10000
# Width of the seq ranges a running maximum is split into, so that one busy
# instrument is spread over many tasks.
SEQ_CHUNK = 1 << 24


def quotes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_quotes(spark, table_path(tables_dir, "quote_messages"))


def read_quotes_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message with its number of copies; nothing parsed or dropped."""
    raw = quotes_table(spark, tables_dir)
    return raw.groupBy(*MESSAGE_ID).agg(
        F.any_value("key", True).alias("key"),
        F.any_value("value", True).alias("value"),
        F.any_value("msg_time", True).alias("msg_time"),
        F.count(F.lit(1)).alias("copies"),
    )


def parsed_messages(raw: DataFrame) -> DataFrame:
    """Every distinct message, parsed: id, instrument (the key), time, bid, ask and error."""
    fields = quote_fields(raw)
    return fields.select(
        *MESSAGE_ID, F.col("key").alias("instrument"), "time", "bid", "ask", "error"
    ).dropDuplicates(MESSAGE_ID)


def parse_quotes_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct quote message, bad ones flagged with the first check they fail."""
    return parsed_messages(quotes_table(spark, tables_dir))


def good_ticks(raw: DataFrame) -> DataFrame:
    """Good quotes as ticks ``instrument, seq, time, bid, ask`` (repeats still present).

    The detector skips repeated ``(instrument, seq)`` rows itself, so a scan
    over these rows needs no separate de-duplication shuffle.
    """
    fields = quote_fields(raw).filter(F.col("error").isNull())
    return fields.select(F.col("key").alias("instrument"), F.col("offset").alias("seq"), "time", "bid", "ask")


def quarantine(raw: DataFrame) -> DataFrame:
    """Each distinct bad message with its offset, key, value and reason."""
    fields = quote_fields(raw).filter(F.col("error").isNotNull())
    return fields.select(*MESSAGE_ID, "key", "value", "msg_time", F.col("error").alias("reason")).dropDuplicates(
        MESSAGE_ID
    )


def ingest(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the tick table and the quarantine of a batch of quote messages; return both paths.

    Messages are parsed once and de-duplicated by ``(kafka_partition,
    offset)``; only bad messages carry their raw JSON through that shuffle.
    The distinct parsed messages are written once (``parsed``), and both
    tables are cut from that stored copy.
    """
    spark = raw.sparkSession
    base = out_dir.rstrip("/")
    ticks_path, bad_path, parsed_path = base + "/ticks", base + "/quarantine", base + "/parsed"
    bad = F.col("error").isNotNull()
    parsed = quote_fields(raw).select(
        *MESSAGE_ID,
        "key",
        F.when(bad, F.col("value")).alias("value"),
        "msg_time",
        "time",
        "bid",
        "ask",
        "error",
    )
    parsed.dropDuplicates(MESSAGE_ID).write.mode("errorifexists").parquet(parsed_path)
    stored = spark.read.parquet(parsed_path)
    ticks = stored.filter(F.col("error").isNull()).select(
        F.col("key").alias("instrument"), F.col("offset").alias("seq"), "time", "bid", "ask"
    )
    ticks.write.mode("errorifexists").parquet(ticks_path)
    quarantined = stored.filter(bad).select(*MESSAGE_ID, "key", "value", "msg_time", F.col("error").alias("reason"))
    quarantined.write.mode("errorifexists").parquet(bad_path)
    return ticks_path, bad_path


def quote_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the quote dump into a tick table and a quarantine; return the tick table."""
    ticks_path, _ = ingest(quotes_table(spark, tables_dir), job_dir(spark, "quote_ingest"))
    return spark.read.parquet(ticks_path).select(*TICK_COLS)


def book_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per side and level of every distinct JSON quote."""
    fields = quote_fields(quotes_table(spark, tables_dir)).filter("is_object")
    books = fields.select(*MESSAGE_ID, "bids", "asks").dropDuplicates(MESSAGE_ID)
    return book_levels(books)


def top_of_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first bid and ask level of every distinct JSON quote, and their mid."""
    fields = quote_fields(quotes_table(spark, tables_dir)).filter("is_object")
    return fields.select(*MESSAGE_ID, "bid", "ask", mid_expr().alias("mid")).dropDuplicates(MESSAGE_ID)


def quote_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time text of every distinct JSON quote and its UTC instant at millisecond precision."""
    fields = quote_fields(quotes_table(spark, tables_dir)).filter("is_object")
    return fields.select(*MESSAGE_ID, "time_text", "time").dropDuplicates(MESSAGE_ID)


def quote_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages and repeated deliveries per key and error kind, good ones included."""
    fields = quote_fields(quotes_table(spark, tables_dir)).select(*MESSAGE_ID, "key", "error")
    per_message = fields.groupBy(*MESSAGE_ID).agg(
        F.any_value("key", True).alias("key"),
        F.any_value("error", True).alias("error"),
        F.count(F.lit(1)).alias("copies"),
    )
    return per_message.groupBy("key", "error").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("copies") - 1).alias("repeats")
    )


def quote_activity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good quotes, heartbeats and other bad messages per key and UTC hour of broker time."""
    fields = quote_fields(quotes_table(spark, tables_dir))
    heartbeat = F.col("is_object") & (F.col("msg_type") == F.lit("HEARTBEAT"))
    per_message = fields.select(
        *MESSAGE_ID,
        "key",
        utc_hour("msg_time").alias("hour"),
        F.col("error").isNull().alias("good"),
        F.coalesce(heartbeat & F.col("error").isNotNull(), F.lit(False)).alias("heartbeat"),
    ).dropDuplicates(MESSAGE_ID)
    return per_message.groupBy("key", "hour").agg(
        F.count_if("good").alias("good"),
        F.count_if("heartbeat").alias("heartbeats"),
        F.count_if(~F.col("good") & ~F.col("heartbeat")).alias("other_bad"),
    )


def running_max_before(rows: DataFrame, part: str, order: str, value: str, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Add ``max_before``: the largest ``value`` among rows of the same ``part`` with a lower ``order``.

    A per-key running maximum would put a busy key in a single task. The
    order is cut into ranges of ``chunk``: each range is scanned on its own,
    and the maxima of all earlier ranges, a small table of one row per key
    and range, are combined with it afterwards. The result is exact.
    """
    with_chunk = rows.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    inner = Window.partitionBy(part, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = with_chunk.groupBy(part, "_chunk").agg(F.max(value).alias("_cmax"))
    earlier = Window.partitionBy(part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select(part, "_chunk", F.max("_cmax").over(earlier).alias("_prefix"))
    scanned = with_chunk.withColumn("_inner", F.max(value).over(inner))
    joined = scanned.join(prefix, [part, "_chunk"], "left")
    best = F.greatest(F.col("_inner"), F.col("_prefix"))
    return joined.withColumn("max_before", best).drop("_chunk", "_inner", "_prefix")


def quote_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, good quotes whose time is earlier than a quote that arrived before them."""
    ticks = good_ticks(quotes_table(spark, tables_dir)).select("instrument", "seq", "time").dropDuplicates(
        ["instrument", "seq"]
    )
    flagged = running_max_before(ticks, "instrument", "seq", "time")
    late = F.col("time") < F.col("max_before")
    lateness = F.when(late, millis_between(F.col("max_before"), F.col("time")))
    return flagged.groupBy("instrument").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(late).alias("late"),
        F.max(lateness).alias("max_late_ms"),
    )


def payload_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, the exact count and maximum and sketched median and 99th percentile of broker lag."""
    fields = quote_fields(quotes_table(spark, tables_dir)).filter(F.col("error").isNull())
    lags = fields.select(
        *MESSAGE_ID, F.col("key").alias("instrument"), millis_between(F.col("msg_time"), F.col("time")).alias("lag_ms")
    ).dropDuplicates(MESSAGE_ID)
    q = F.percentile_approx("lag_ms", [0.5, 0.99], QUANTILE_ACCURACY)
    return lags.groupBy("instrument").agg(
        F.count(F.lit(1)).alias("quotes"), q.alias("_q"), F.max("lag_ms").alias("max_ms")
    ).select("instrument", "quotes", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"), "max_ms")


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct messages, repeated rows and conflicting offsets per topic partition.

    Identical rows are counted map-side first, so each distinct row crosses
    the shuffle once per task; the later steps handle one row per message.
    """
    dumps = [
        read_quotes(spark, table_path(tables_dir, "quote_messages")),
        read_overshoot_messages(spark, table_path(tables_dir, "overshoot_messages")),
        read_dchange_messages(spark, table_path(tables_dir, "dchange_messages")),
    ]
    rows = dumps[0].unionByName(dumps[1]).unionByName(dumps[2])
    variants = rows.groupBy("topic", *MESSAGE_ID, "key", "value", "msg_time").agg(F.count(F.lit(1)).alias("n"))
    per_offset = variants.groupBy("topic", *MESSAGE_ID).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_offset.groupBy("topic", "kafka_partition").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("variants") > 1).alias("conflicts"),
    )
