"""Run detection (gaps and islands) and running totals per key.

A window shuffles all rows of a key to one task. That is safe when the time range bounds the row count, as it
does after aggregating to one row per snapshot or hour; use :func:`number_runs` in that case. :class:`RunMerger`
and :func:`with_running_total` handle keys of any size: they partition by time block, and only per-block
summaries are combined across the whole key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LagAccessor = Callable[[str], Column]


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    continues: Callable[[LagAccessor], Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, which numbers each key's runs from 1.

    ``continues`` returns whether a row belongs to the same run as the previous row. It receives a function that
    returns a column's lagged value. A null result, as on the first row, starts a new run.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    is_continuation = continues(lambda column: F.lag(column).over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = df.withColumn(output_col, F.when(is_continuation, 0).otherwise(1))
    return flagged_df.withColumn(
        output_col, F.sum(output_col).over(cumulative_window).cast("int")
    )


@dataclass(frozen=True)
class RunMerger:
    """Finds maximal runs by merging run *segments* over progressively larger blocks.

    A row's *step* is a struct that orders it within its key and holds the fields ``continues`` needs to compare
    two consecutive steps. A segment has its ``first`` and ``last`` step, the steps immediately ``before`` and
    ``after`` it, and its ``measures``, each aggregated with a function such as ``F.sum`` or ``F.max``.
    """

    keys: Sequence[str]
    continues: Callable[[Column, Column], Column]
    measures: Mapping[str, Callable[[str], Column]]

    def pieces(self, df: DataFrame, step: Column) -> DataFrame:
        """Convert each row to a single-step segment with null neighbours."""
        null_step = F.when(F.lit(False), step)
        boundary_cols = [
            step.alias("first"),
            step.alias("last"),
            null_step.alias("before"),
            null_step.alias("after"),
        ]
        return df.select(*self.keys, *boundary_cols, *self.measures)

    def stitch(self, segments: DataFrame, block: Column | None = None) -> DataFrame:
        """Merge consecutive segments of the same run within each ``block``, or across the whole key if omitted.

        A segment with both neighbours known is complete and gets its own window partition. That leaves at most
        two segments from each block of the previous pass in the key's window.
        """
        completed_salt = F.expr(
            "if(before IS NOT NULL AND after IS NOT NULL, xxhash64(first), NULL)"
        )
        partition_cols = [*self.keys, "_block", "_finished"]
        window = Window.partitionBy(*partition_cols).orderBy("first")
        neighbour_cols = {
            "before": F.coalesce("before", F.lag("last").over(window)),
            "after": F.coalesce("after", F.lead("first").over(window)),
            "_place": F.row_number().over(window),
        }
        run_start_flag = F.when(
            self.continues(F.col("before"), F.col("first")), 0
        ).otherwise(1)
        return (
            segments.withColumns(
                {
                    "_block": F.lit(0) if block is None else block,
                    "_finished": completed_salt,
                }
            )
            .withColumns(neighbour_cols)
            .withColumn(
                "_run",
                F.sum(run_start_flag).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*partition_cols, "_run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.expr("min_by(before, _place) AS before"),
                F.expr("max_by(after, _place) AS after"),
                *[
                    agg_func(name).alias(name)
                    for name, agg_func in self.measures.items()
                ],
            )
            .drop("_block", "_finished", "_run")
        )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``value`` per key, ordered by ``order_col`` and including ties.

    ``block`` must be non-decreasing in ``order_col``. ``df`` is scanned twice.
    """
    blocked_df = df.withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.sum(value).alias("_carried"))
        .withColumn(
            "_carried", F.coalesce(F.sum("_carried").over(preceding_window), F.lit(0))
        )
    )
    block_running_sum = F.sum(value).over(
        Window.partitionBy(*keys, "_block").orderBy(order_col)
    )
    totals = blocked_df.join(block_offsets, [*keys, "_block"]).withColumn(
        output_col, block_running_sum + F.col("_carried")
    )
    return totals.drop("_block", "_carried")
