"""Time series with at most one row per *tick*, an integer index of days or five-minute intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TICK = "tick"
_TICKS_PER_CHUNK = 4_096


def generate_ticks(bounds_df: DataFrame) -> DataFrame:
    """Generate every tick from each row's ``first`` to its ``last``, inclusive."""
    return (
        bounds_df.selectExpr(
            "last", f"explode(sequence(first, last, {_TICKS_PER_CHUNK})) AS start"
        )
        .repartition("start")
        .selectExpr(
            f"explode(sequence(start, least(last, start + {_TICKS_PER_CHUNK - 1}))) AS {TICK}"
        )
    )


def fill_missing_ticks(df: DataFrame) -> DataFrame:
    """Add a row of nulls for each missing tick between the first and the last."""
    return generate_ticks(
        df.agg(F.min(TICK).alias("first"), F.max(TICK).alias("last"))
    ).join(df, TICK, "left")


def rolling_sums(
    df: DataFrame, measures: Sequence[str], window_sizes: Mapping[str, int]
) -> DataFrame:
    """Add ``<measure>_<suffix>``, the rolling sum over ``window_sizes[suffix]`` ticks ending at the current row.

    Ticks are bucketed into blocks the size of the largest window and each row is replicated into the next block,
    so a window partition covers at most two blocks. Subtracting two running sums costs the same for any window size.
    """
    block_sql = f"floor({TICK} / {max(window_sizes.values())})"
    replicated_df = df.selectExpr(
        "*", f"explode(array({block_sql}, {block_sql} + 1)) AS _block"
    )
    block_window = Window.partitionBy("_block").orderBy(TICK)
    frames = {
        lag: block_window.rangeBetween(Window.unboundedPreceding, -lag)
        for lag in (0, *window_sizes.values())
    }

    sums = []
    for measure in measures:
        running_sums = {
            lag: F.zeroifnull(F.sum(measure).over(frame))
            for lag, frame in frames.items()
        }
        sums += [
            (running_sums[0] - running_sums[size]).alias(f"{measure}_{suffix}")
            for suffix, size in window_sizes.items()
        ]
    return (
        replicated_df.select("*", *sums).filter(f"_block = {block_sql}").drop("_block")
    )
