"""Scale ladders: validation, loading and the fan-out of ticks into series."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscale.functions.ticks import is_finite

DEFAULT_LADDER = "default"


def check_scales(scales) -> list[float]:
    """Return ``scales`` as floats, or raise if any is missing, repeated or outside (0, 100)."""
    values = [float(s) if s is not None else None for s in scales]
    if not values:
        raise ValueError("a ladder needs at least one scale")
    seen = set()
    for s in values:
        if s is None or not math.isfinite(s) or not (0.0 < s < 100.0):
            raise ValueError(f"scale {s!r} is not a percentage strictly between 0 and 100")
        if s in seen:
            raise ValueError(f"scale {s!r} is repeated")
        seen.add(s)
    return values


def validate_scales(scale_sets: DataFrame) -> DataFrame:
    """One row per ladder: counts of null, out-of-range and repeated scales, and ``valid``.

    A scale is repeated when a lower position of the same ladder holds the
    same in-range value.
    """
    in_range = is_finite(F.col("scale")) & (F.col("scale") > 0.0) & (F.col("scale") < 100.0)
    first_pos = F.min("position").over(Window.partitionBy("ladder", "scale"))
    flagged = scale_sets.select(
        "ladder",
        F.col("scale").isNull().alias("is_null"),
        (F.col("scale").isNotNull() & ~in_range).alias("out_of_range"),
        (in_range & (F.col("position") > first_pos)).alias("repeated"),
    )
    counts = flagged.groupBy("ladder").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if("is_null").alias("n_null"),
        F.count_if("out_of_range").alias("n_out_of_range"),
        F.count_if("repeated").alias("n_repeated"),
    )
    return counts.withColumn(
        "valid", (F.col("n_null") == 0) & (F.col("n_out_of_range") == 0) & (F.col("n_repeated") == 0)
    )


def ladder_scales(scale_sets: DataFrame, ladder: str = DEFAULT_LADDER) -> list[float]:
    """The usable scales of one ladder, in position order.

    Null entries are skipped and a repeated scale counts once, at its first
    position; a scale outside (0, 100) is an error. Ladders are parameters, whose
    number does not grow with the ticks: they become literals of the plan.
    """
    rows = scale_sets.filter(F.col("ladder") == F.lit(ladder)).select("position", "scale").collect()
    if not rows:
        raise ValueError(f"ladder {ladder!r} not found")
    rows.sort(key=lambda r: r["position"])
    usable: list[float] = []
    for r in rows:
        if r["scale"] is not None and r["scale"] not in usable:
            usable.append(r["scale"])
    return check_scales(usable)


def valid_ladders(scale_sets: DataFrame) -> dict[str, list[float]]:
    """Every ladder that passes :func:`validate_scales`, with its scales; none if no ladder does."""
    good = validate_scales(scale_sets).filter("valid").select("ladder")
    rows = scale_sets.join(good, "ladder", "left_semi").select("ladder", "position", "scale").collect()
    ladders: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["ladder"], r["position"])):
        ladders.setdefault(r["ladder"], []).append(r["scale"])
    return {name: check_scales(values) for name, values in ladders.items()}


def scales_array(scales) -> F.Column:
    return F.array(*[F.lit(float(s)).cast("double") for s in check_scales(scales)])


def fan_out_scales(ticks: DataFrame, scales) -> DataFrame:
    """Repeat every tick once per scale, adding ``scale``: one row per tick and series."""
    cols = [c for c in ticks.columns if c != "instrument"]
    return ticks.select("instrument", F.explode(scales_array(scales)).alias("scale"), *cols)
