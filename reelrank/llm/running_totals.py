"""Global prefix sums that avoid a single-partition window."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from reelrank.llm.columns import unique_column_name
from reelrank.runtime import task_count


class RunningTotals:
    """Running aggregates ordered by numeric or string columns, ascending with nulls first.

    The constructor range-partitions ``df`` and collects each partition's minimum key and totals.
    :meth:`add_to` then scans each range independently, starting from the totals of the preceding
    ranges. A row's range depends only on its key, so task retries are deterministic. Skewed values
    in the first sort column are spread across ranges by the remaining columns.

    Each column in ``sums`` produces a cumulative sum, and each column in ``latest`` is
    forward-filled with its last non-null value. Both include the current row. ``df`` is read twice.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        sums: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ):
        self._order = list(order)
        self._key = struct(*order)
        self._sums = dict(sums or {})
        self._latest = dict(latest or {})
        summary_df = self._summarise(df)
        summary_rows = sorted(
            summary_df.select("index", to_json(struct("*"))).collect()
        )

        self.totals = dict.fromkeys(self._sums, 0)
        last_values, range_starts = {}, []
        for stats in (json.loads(stats_json) for _, stats_json in summary_rows):
            range_starts.append({"key": stats["key"], **self.totals, **last_values})
            self.totals = {
                name: total + stats.get(name, 0) for name, total in self.totals.items()
            }
            last_values |= {name: stats[name] for name in self._latest if name in stats}
        self._n_ranges = max(1, len(range_starts))
        self._starts = from_json(
            lit(json.dumps(range_starts)), ArrayType(summary_df.schema)
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the running aggregates as columns.

        ``df`` must contain the same rows passed to the constructor, but may have extra columns.
        """
        index_col = unique_column_name(df, "range_index")
        ordered_window = Window.partitionBy(index_col).orderBy(self._order)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        range_start = get(self._starts, index_col)
        sums = {
            name: range_start[name]
            + coalesce(F.sum(value).over(running_window), lit(0))
            for name, value in self._sums.items()
        }
        latest = {
            name: coalesce(
                last(value, ignorenulls=True).over(running_window), range_start[name]
            )
            for name, value in self._latest.items()
        }
        return (
            df.withColumn(index_col, self._range_index())
            .repartitionById(self._n_ranges, index_col)
            .withColumns(sums | latest)
            .drop(index_col)
        )

    def _summarise(self, df: DataFrame) -> DataFrame:
        value_cols = (
            value.alias(name) for name, value in (self._sums | self._latest).items()
        )
        return (
            df.select(self._key.alias("key"), *value_cols)
            .repartitionByRange(task_count(df.sparkSession), "key")
            .withColumn("index", spark_partition_id())
            .groupBy("index")
            .agg(
                F.min("key").alias("key"),
                *(F.sum(name).alias(name) for name in self._sums),
                *(
                    max_by(name, when(isnotnull(name), col("key"))).alias(name)
                    for name in self._latest
                ),
            )
        )

    def _range_index(self) -> Column:
        """Binary search for the last range that starts at or before the row's key."""

        def advance_index(index: Column, step: Column) -> Column:
            can_advance = get(self._starts, index + step)["key"] <= self._key
            return when(can_advance, index + step).otherwise(index)

        steps = [1 << bit for bit in reversed(range(self._n_ranges.bit_length()))]
        return aggregate(lit(steps), lit(0), advance_index)


def with_running_sums(
    df: DataFrame, order: Sequence[Column | str], **sums: Column
) -> DataFrame:
    """Add the named cumulative sums to ``df`` in the given order, including the current row."""
    return RunningTotals(df, order, sums).add_to(df)
