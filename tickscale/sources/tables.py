"""Readers and writers with fixed schemas.

Nothing here infers a schema: every table and feed has one declared layout,
so a stray file cannot change column types, and Parquet scans get the
column pruning and filter pushdown Catalyst derives from the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.functions.codecs import decode_overshoots, encode_dchanges, encode_overshoots
from tickscale.session import table_path

TICK_SCHEMA = "instrument string, seq bigint, time timestamp, bid double, ask double"
MESSAGE_SCHEMA = (
    "offset bigint, kafka_partition int, key string, value string, topic string, msg_time timestamp"
)
STATE_SCHEMA = (
    "instrument string, scale double, direction int, prev_ext double, ext double, price double, "
    "seq bigint, time timestamp"
)
SCALE_SCHEMA = "ladder string, position int, scale double"
# Keyed feed rows as the jobs write them: the payload plus order and time.
FEED_SCHEMA = "key string, value string, offset bigint, timestamp timestamp"


def read_ticks(spark: SparkSession, tables_dir: str, name: str = "tick_history") -> DataFrame:
    return spark.read.schema(TICK_SCHEMA).parquet(table_path(tables_dir, name))


def read_states(spark: SparkSession, tables_dir: str, name: str = "series_state") -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(table_path(tables_dir, name))


def read_scale_sets(spark: SparkSession, tables_dir: str, name: str = "scale_sets") -> DataFrame:
    return spark.read.schema(SCALE_SCHEMA).parquet(table_path(tables_dir, name))


def read_messages(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    options: dict | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read keyed messages as ``offset, kafka_partition, key, value, topic, msg_time``.

    ``format='kafka'`` reads a topic (``options`` carry ``subscribe`` and the
    broker settings; the start defaults to the earliest offset) and maps
    Kafka's columns onto the same layout, decoding key and value as UTF-8.
    Any other format reads message dumps with the fixed schema above.
    """
    options = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if format == "kafka":
        options.setdefault("startingOffsets", "earliest")
        raw = reader.format("kafka").options(**options).load()
        return raw.select(
            F.col("offset"),
            F.col("partition").alias("kafka_partition"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            F.col("topic"),
            F.col("timestamp").alias("msg_time"),
        )
    return reader.format(format).schema(MESSAGE_SCHEMA).options(**options).load(path)


def read_quotes(
    spark: SparkSession, path: str, format: str = "parquet", options: dict | None = None, streaming: bool = False
) -> DataFrame:
    """Raw quote messages of the ``pricing`` topic (or a dump of it)."""
    if format == "kafka":
        options = {"subscribe": "pricing", **(options or {})}
    return read_messages(spark, path, format, options, streaming)


def read_overshoot_messages(
    spark: SparkSession, path: str, format: str = "parquet", options: dict | None = None, streaming: bool = False
) -> DataFrame:
    """Raw messages of the ``overshoots`` feed (or a dump of it)."""
    if format == "kafka":
        options = {"subscribe": "overshoots", **(options or {})}
    return read_messages(spark, path, format, options, streaming)


def read_dchange_messages(
    spark: SparkSession, path: str, format: str = "parquet", options: dict | None = None, streaming: bool = False
) -> DataFrame:
    """Raw messages of the ``dchange`` feed (or a dump of it)."""
    if format == "kafka":
        options = {"subscribe": "dchange", **(options or {})}
    return read_messages(spark, path, format, options, streaming)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_feed(feed: DataFrame, path: str, format: str = "parquet", options: dict | None = None) -> None:
    """Write keyed feed rows ``key, value, offset, timestamp``.

    Files keep ``offset`` and ``timestamp`` so a reader can restore order and
    time; on Kafka only key and value are sent and the broker assigns its own
    offsets and timestamps. JSON packs well, so Parquet files use zstd unless
    ``options`` say otherwise.
    """
    options = ({"compression": "zstd"} if format == "parquet" else {}) | (options or {})
    if format == "kafka":
        feed.select("key", "value").write.format("kafka").options(**options).save()
        return
    feed.write.format(format).options(**options).mode("errorifexists").save(path)


def read_feed(spark: SparkSession, path: str, format: str = "parquet", streaming: bool = False) -> DataFrame:
    """Read feed rows written by :func:`write_feed` as message rows.

    ``offset`` and ``timestamp`` become ``offset`` and ``msg_time``, so the
    decoders read a written feed exactly like a topic dump.
    """
    reader = spark.readStream if streaming else spark.read
    feed = reader.format(format).schema(FEED_SCHEMA).load(path)
    return feed.select(
        "offset",
        F.lit(0).cast("int").alias("kafka_partition"),
        "key",
        "value",
        F.lit(None).cast("string").alias("topic"),
        F.col("timestamp").alias("msg_time"),
    )


# ---------------------------------------------------------------- the two feeds


def write_overshoots(states: DataFrame, path: str, format: str = "parquet", options: dict | None = None) -> None:
    """Publish overshoot states (``instrument, scale, seq, time, direction, prev_ext, ext, price``) as the keyed feed."""
    write_feed(encode_overshoots(states), path, format, options)


def write_dchanges(events: DataFrame, path: str, format: str = "parquet", options: dict | None = None) -> None:
    """Publish directional changes (``instrument, scale, seq, time, direction, prev_ext``) as the keyed feed."""
    write_feed(encode_dchanges(events), path, format, options)


def read_overshoots(
    spark: SparkSession, path: str, format: str = "parquet", options: dict | None = None, streaming: bool = False
) -> DataFrame:
    """Typed good messages of an overshoot feed: a written feed folder, a topic dump, or the topic itself.

    ``format='feed'`` reads a folder written by :func:`write_overshoots`
    (order in ``offset``, repeats by ``(key, offset)``); any other format is
    read as message rows. A stream keeps every good message, since its next
    stage skips repeats by offset.
    """
    if format == "feed":
        raw, distinct_on = read_feed(spark, path, streaming=streaming), ("key", "offset")
    else:
        raw, distinct_on = read_overshoot_messages(spark, path, format, options, streaming), ("kafka_partition", "offset")
    return decode_overshoots(raw, distinct_on=None if streaming else distinct_on)
