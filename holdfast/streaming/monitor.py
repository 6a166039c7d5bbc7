"""Shared building blocks for the windowed monitors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import clock
from holdfast.plans.timeline import TICK, generate_ticks, fill_missing_ticks
from holdfast.sources.tables import from_records, create_empty_df
from holdfast.streaming.results import ResultTable
from holdfast.streaming.runner import AVAILABLE_NOW, Pace

PANE = clock.FIVE_MINUTES_SECONDS
PANES_PER_DAY = clock.DAY_SECONDS // PANE

# An inclusive (first, last) range of ticks, i.e. pane indices.
TickRange = tuple[int, int]


def aggregate_by_pane(
    events: DataFrame, *agg_exprs: Column, labels: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate events by ``labels`` and five-minute tumbling window (pane) of ``logged_at``, indexed by ``tick``."""
    panes = events.groupBy(F.window("logged_at", f"{PANE} seconds"), *labels).agg(
        *agg_exprs
    )
    return panes.withColumn(TICK, clock.period_index("window.start", PANE)).drop(
        "window"
    )


def pane_start() -> Column:
    """Return the start timestamp of a row's pane."""
    return clock.period_start(F.col(TICK), PANE)


def pane_end() -> Column:
    """Return the exclusive end timestamp of a row's pane."""
    return clock.period_start(F.col(TICK) + 1, PANE)


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation, ``count``, whose rows ``report`` transforms into results keyed by ``keys``.

    ``lookback`` is 0 if each result depends on a single row of counts. Otherwise it is the number of panes that
    a result spans: the counts then have one row per pane, and the first key is the result's timestamp. Each event
    therefore updates one state row, whereas a 24-hour sliding window would update 288. If ``quiet_panes`` is set,
    empty panes between the first and last events are also reported.
    """

    count: Callable[[DataFrame], DataFrame]
    report: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    lookback: int = 0
    quiet_panes: bool = False

    def over(self, events: DataFrame) -> DataFrame:
        """Compute the results for a static DataFrame of events, e.g. for a backfill."""
        counts = self.count(events)
        return self.report(fill_missing_ticks(counts) if self.quiet_panes else counts)

    def follow(
        self, events: DataFrame, output_dir: str, config: Pace = AVAILABLE_NOW
    ) -> DataFrame:
        """Maintain the results for an event stream under ``output_dir``, and return them when the query stops."""
        spark = events.sparkSession
        counts = self.count(events)
        result_table = ResultTable(
            spark,
            f"{output_dir}/results",
            self.report(create_empty_df(spark, counts.schema)).schema,
            self.keys,
        )
        if not self.lookback:
            config.run(
                counts,
                lambda batch_df, _batch_id: result_table.upsert(self.report(batch_df)),
                output_dir,
                "update",
            )
            return result_table.read()

        # Including the day in the key lets filters on it be pushed down to the scan, before revisions are merged.
        counts = counts.withColumn("day", F.floor(F.col(TICK) / PANES_PER_DAY))
        pane_table = ResultTable(
            spark, f"{output_dir}/panes", counts.schema, ["day", TICK]
        )

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            updated_panes = pane_table.upsert(batch_df.sortWithinPartitions(TICK))
            if (
                changed_ranges := updated_panes.groupBy("day")
                .agg(F.min(TICK), F.max(TICK))
                .drop("day")
                .collect()
            ):
                result_table.upsert(
                    self._results_in(
                        self._affected(changed_ranges, result_table.versions()),
                        pane_table.read(),
                    )
                )

        config.run(counts, process_batch, output_dir, "update")
        return result_table.read()

    def _affected(
        self, changed_ranges: Sequence[TickRange], existing_results: DataFrame
    ) -> list[TickRange]:
        """Return the tick ranges to recompute: each changed range extended by the lookback, plus new empty panes."""
        tick_ranges = [
            (first, last + self.lookback - 1) for first, last in changed_ranges
        ]
        if not self.quiet_panes:
            return tick_ranges
        min_changed = min(changed_ranges)[0]
        max_changed = max(changed_ranges)[1]
        tick = clock.period_index(self.keys[0], PANE) - 1
        min_existing, max_existing = existing_results.agg(
            F.min(tick), F.max(tick)
        ).first()
        if min_existing is None:
            return [(min_changed, max_changed)]
        tick_ranges += [
            (min_changed, min_existing - 1),
            (max_existing + 1, max_changed),
        ]
        return [
            (first, min(last, max(max_changed, max_existing)))
            for first, last in tick_ranges
            if first <= last
        ]

    def _results_in(
        self, tick_ranges: Sequence[TickRange], panes: DataFrame
    ) -> DataFrame:
        """Compute the results for ``tick_ranges``, reading panes only for the days within their lookback."""
        input_ranges = [
            (first - self.lookback + 1, last) for first, last in tick_ranges
        ]
        days = {
            day
            for first, last in input_ranges
            for day in range(first // PANES_PER_DAY, last // PANES_PER_DAY + 1)
        }
        input_panes = panes.filter(
            f"day IN ({', '.join(map(str, sorted(days)))})"
        ).drop("day")
        bounds = [{"first": first, "last": last} for first, last in tick_ranges]
        ticks = generate_ticks(
            from_records(panes.sparkSession, bounds, "first long, last long")
        ).distinct()
        results = self.report(
            input_panes.join(ticks, TICK, "full") if self.quiet_panes else input_panes
        )
        return results.join(
            ticks.select(pane_end().alias(self.keys[0])), self.keys[0], "left_semi"
        )
