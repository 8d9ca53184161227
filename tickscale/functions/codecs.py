"""JSON codecs of the three feeds, as built-in Spark expressions.

Quotes arrive as keyed JSON messages; the instrument is the message key,
never the payload. Overshoot and directional-change feeds are keyed by
``<instrument>_<scale>`` with JSON payloads ``{scale, direction, prevExt,
ext, price}`` and ``{scale, direction, prevExt}``. Everything here runs in
the JVM (``try_parse_json``, ``from_json``, higher-order array functions), so
a whole table or stream of messages is parsed without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscale.functions.ticks import is_finite

TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.(\d{1,9}))?Z\z"
NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
OBJECT_PATTERN = r"(?s)\A\s*\{.*\}\s*\z"
# The checks a quote must pass, in the order they are applied.
QUOTE_ERRORS = ("null_key", "bad_json", "missing_field", "empty_book", "bad_level", "bad_time", "bad_mid")
ON_ERROR = ("fail", "drop", "keep")

OVERSHOOT_SCHEMA = "scale: double, direction: int, prevExt: double, ext: double, price: double"
DCHANGE_SCHEMA = "scale: double, direction: int, prevExt: double"


# ---------------------------------------------------------------- prices and times


def one_object(value: Column) -> Column:
    """Text that is one JSON object, as a variant array of it; null for any other text.

    The parser stops after a complete value, so the text is parsed between
    brackets, where anything that follows the object is an error or a second
    element. An object that repeats a field name is not accepted.
    """
    return F.try_parse_json(F.when(value.rlike(OBJECT_PATTERN), F.concat(F.lit("["), value, F.lit("]"))))


def is_alone(parsed: Column) -> Column:
    """Whether :func:`one_object` found an object and nothing after it."""
    return parsed.isNotNull() & F.try_variant_get(parsed, "$[1]", "variant").isNull()


def typed_levels(parsed: Column, side: str) -> Column:
    """One side of a book as an array of ``(price, liquidity)``; null if it is no array.

    ``price`` is a string or number that reads as a finite double, ``liquidity``
    a JSON integer that fits a long; each is null otherwise.
    """
    levels = F.try_variant_get(parsed, f"$[0].{side}", "array<variant>")
    texts = F.transform(
        levels,
        lambda x: F.struct(
            F.try_variant_get(x, "$.price", "string").alias("price"),
            F.try_variant_get(x, "$.liquidity", "variant").alias("liquidity"),
        ),
    )
    numbers = F.transform(
        texts,
        lambda x: F.struct(
            F.when(x["price"].rlike(NUMBER_PATTERN), x["price"].try_cast("double")).alias("price"),
            F.when(F.schema_of_variant(x["liquidity"]) == "BIGINT", F.try_variant_get(x["liquidity"], "$", "bigint")).alias("liquidity"),
        ),
    )
    return F.transform(numbers, lambda x: F.struct(F.when(is_finite(x["price"]), x["price"]).alias("price"), x["liquidity"].alias("liquidity")))


def quote_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.f{1,9}]Z`` as a UTC instant truncated to milliseconds.

    The fraction is cut, never rounded, to three digits. The result does not
    depend on the session time zone; text of any other form gives null.
    """
    fraction = F.regexp_extract(text, TIME_PATTERN, 2)
    millis = F.rpad(F.substring(fraction, 1, 3), 3, "0")
    canonical = F.concat(F.substring(text, 1, 19), F.lit("."), millis, F.lit("Z"))
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.when(text.rlike(TIME_PATTERN), parsed)


# ---------------------------------------------------------------- quotes


def quote_fields(raw: DataFrame) -> DataFrame:
    """Parse the ``value`` of quote messages once, keeping every message.

    Adds ``msg_type``, ``time_text`` (the time field when it is a JSON
    string), ``time``, ``bids`` and ``asks`` (arrays of typed levels, null where
    not an array), ``is_object``, ``bid``, ``ask`` (first-level prices) and
    ``error`` (the first failing check of :data:`QUOTE_ERRORS`, null for a
    good quote). Other payload fields, including the payload instrument and
    ``tradeable``, are ignored.
    """
    parsed = F.col("_parsed")
    time_given = F.schema_of_variant(F.try_variant_get(parsed, "$[0].time", "variant")) == "STRING"
    read = F.struct(
        F.try_variant_get(parsed, "$[0].type", "string").alias("msg_type"),
        F.when(time_given, F.try_variant_get(parsed, "$[0].time", "string")).alias("time_text"),
        typed_levels(parsed, "bids").alias("bids"),
        typed_levels(parsed, "asks").alias("asks"),
        parsed.isNotNull().alias("is_object"),
    )
    # The parsed fields leave through generators: Catalyst pushes a filter on
    # them into a projection by substituting their definitions, which would
    # repeat the JSON parse once per reference, but it never pushes a filter on
    # generated columns below the generator.
    whole = raw.select(*raw.columns, F.inline(F.array(F.struct(one_object(F.col("value")).alias("_whole")))))
    alone = whole.select(*raw.columns, F.when(is_alone(F.col("_whole")), F.col("_whole")).alias("_parsed"))
    fields = alone.select(*raw.columns, F.inline(F.array(read)))
    timed = fields.select("*", F.inline(F.array(F.struct(quote_time(F.col("time_text")).alias("time")))))

    bid, ask = (F.try_element_at(side, F.lit(1))["price"] for side in ("bids", "asks"))
    good_levels = [F.forall(side, lambda x: x["price"].isNotNull() & x["liquidity"].isNotNull()) for side in ("bids", "asks")]
    error = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("time_text").isNull() | F.col("bids").isNull() | F.col("asks").isNull(), F.lit("missing_field"))
        .when((F.size("bids") == 0) | (F.size("asks") == 0), F.lit("empty_book"))
        .when(~(good_levels[0] & good_levels[1]), F.lit("bad_level"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
        .when(~((bid + ask) / F.lit(2.0) > F.lit(0.0)), F.lit("bad_mid"))
    )
    return timed.select("*", bid.alias("bid"), ask.alias("ask"), error.alias("error"))


def parse_quotes(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Turn quote messages into ``kafka_partition, offset, instrument, time, bid, ask``.

    ``instrument`` is the message key, verbatim. ``on_error`` decides what
    happens to bad messages: ``'fail'`` raises when one is met,
    ``'drop'`` removes them, ``'keep'`` keeps them with an ``error`` column
    naming the first failed check (null for good quotes). Other columns of
    ``raw`` (such as ``msg_time``) are kept.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    fields = quote_fields(raw)
    keep = [c for c in raw.columns if c not in ("key", "value", "topic")]
    out = fields.select(
        *keep, F.col("key").alias("instrument"), "time", "bid", "ask", "error"
    )
    if on_error == "drop":
        return out.filter(F.col("error").isNull()).drop("error")
    if on_error == "fail":
        # a filter, unlike a dropped column, is never pruned from the plan
        message = F.concat(F.lit("bad quote message: "), F.col("error"))
        passes = F.when(F.col("error").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
        return out.filter(passes).drop("error")
    return out


def book_levels(fields: DataFrame) -> DataFrame:
    """One typed row per side and level of each parsed quote (see :func:`quote_fields`).

    ``level`` is the 1-based position in the array, not a price rank.
    """
    def side(name: str, label: str) -> DataFrame:
        return fields.select(
            "kafka_partition", "offset", F.lit(label).alias("side"), F.posexplode(name).alias("pos", "lv")
        )

    rows = side("bids", "bid").unionByName(side("asks", "ask"))
    return rows.select(
        "kafka_partition",
        "offset",
        "side",
        (F.col("pos") + 1).cast("int").alias("level"),
        "lv.price",
        "lv.liquidity",
    )


# ---------------------------------------------------------------- series keys


def series_key(instrument: Column | str = "instrument", scale: Column | str = "scale") -> Column:
    """``<instrument>_<scale>`` with the scale in the JVM's shortest round-trip form (5.0, 1.0E-4)."""
    instrument = F.col(instrument) if isinstance(instrument, str) else instrument
    scale = F.col(scale) if isinstance(scale, str) else scale
    return F.concat(instrument, F.lit("_"), scale.cast("string"))


def key_instrument(key: Column | str = "key") -> Column:
    """The text before the last underscore of a series key, or null without one."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(F.instr(key, "_") > 0, F.regexp_extract(key, r"(?s)\A(.*)_", 1))


def key_scale(key: Column | str = "key") -> Column:
    """The text after the last underscore of a series key as a double, or null."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(F.instr(key, "_") > 0, F.substring_index(key, "_", -1).try_cast("double"))


def split_series_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Add ``instrument`` and ``scale`` recovered from a series key."""
    return df.withColumn("instrument", key_instrument(key)).withColumn("scale", key_scale(key))


# ---------------------------------------------------------------- feeds


def encode_overshoots(states: DataFrame) -> DataFrame:
    """Feed rows ``key, value, offset, timestamp`` of overshoot states.

    ``value`` is ``{scale, direction, prevExt, ext, price}``; ``offset`` and
    ``timestamp`` carry the state's ``seq`` and ``time``.
    """
    payload = F.struct(
        "scale", "direction", F.col("prev_ext").alias("prevExt"), "ext", "price"
    )
    return states.select(
        series_key().alias("key"),
        F.to_json(payload).alias("value"),
        F.col("seq").alias("offset"),
        F.col("time").alias("timestamp"),
    )


def encode_dchanges(events: DataFrame, order: str = "seq", time: str = "time") -> DataFrame:
    """Feed rows ``key, value, offset, timestamp`` of directional changes; value ``{scale, direction, prevExt}``.

    Events that have a ``key`` already keep it as it is.
    """
    payload = F.struct("scale", "direction", F.col("prev_ext").alias("prevExt"))
    return events.select(
        "key" if "key" in events.columns else series_key().alias("key"),
        F.to_json(payload).alias("value"),
        F.col(order).alias("offset"),
        F.col(time).alias("timestamp"),
    )


def _decode(raw: DataFrame, schema: str, fields: list[tuple[str, str]], distinct_on) -> DataFrame:
    # Parsed between brackets, so that text after the object makes it bad.
    wrapped = F.when(F.col("value").rlike(OBJECT_PATTERN), F.concat(F.lit("["), F.col("value"), F.lit("]")))
    found = F.from_json(wrapped, f"array<struct<{schema}>>", {"allowSingleQuotes": "false"})
    lists = raw.select("kafka_partition", "offset", "key", "msg_time", F.inline(F.array(F.struct(found.alias("_found")))))
    msg = lists.select("kafka_partition", "offset", "key", "msg_time", F.when(F.size("_found") == 1, F.col("_found")[0]).alias("_j"))
    good = F.col("_j").isNotNull() & F.col("_j.direction").isin(1, -1)
    for name, _ in fields:
        good = good & is_finite(F.col(f"_j.{name}"))
    decoded = msg.filter(good).select(
        key_instrument().alias("instrument"),
        key_scale().alias("scale"),
        "kafka_partition",
        "offset",
        "msg_time",
        F.col("_j.direction").alias("direction"),
        *[F.col(f"_j.{name}").alias(alias) for name, alias in fields],
        "key",
    )
    return decoded if distinct_on is None else decoded.dropDuplicates(list(distinct_on))


def decode_overshoots(raw: DataFrame, distinct_on=("kafka_partition", "offset")) -> DataFrame:
    """Typed rows of good overshoot messages, one per distinct message.

    A message is good when its value is a JSON object with numeric scale,
    prevExt, ext and price and a direction of 1 or -1. The series comes from
    the key; without a readable scale at its end, ``scale`` is null. Repeated deliveries
    (same ``distinct_on``) count once; in a topic dump that is
    ``(kafka_partition, offset)``, in a written feed ``(key, offset)``.
    ``distinct_on=None`` keeps every good message, for streams whose next
    stage skips repeats itself.
    """
    fields = [("scale", "payload_scale"), ("prevExt", "prev_ext"), ("ext", "ext"), ("price", "price")]
    return _decode(raw, OVERSHOOT_SCHEMA, fields, distinct_on).drop("payload_scale")


def decode_dchanges(raw: DataFrame, distinct_on=("kafka_partition", "offset")) -> DataFrame:
    """Typed rows of good directional-change messages, one per distinct message."""
    fields = [("scale", "payload_scale"), ("prevExt", "prev_ext")]
    return _decode(raw, DCHANGE_SCHEMA, fields, distinct_on).drop("payload_scale")
