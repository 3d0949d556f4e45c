"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ordering columns for deduplicating responses: the one with the highest values is kept.
RESPONSE_ORDER = ("fetched_at", "response_id")


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream references don't re-evaluate it.

    Spark pushes filters through a plain ``withColumn`` and inlines its expression at every reference.
    Wrapping the expression in a generator blocks that pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = RESPONSE_ORDER,
    keep_ties: bool = False,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order`` values. Nulls rank lowest.

    ``keep_ties`` keeps all top-ranked rows, i.e. every row of the latest response. Spark also applies the
    rank filter before the shuffle, so a hot key shuffles only the top-ranked rows of each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.desc(name) for name in order])
    rank = F.rank() if keep_ties else F.row_number()
    return (
        rows.withColumn("_place", rank.over(window)).filter("_place = 1").drop("_place")
    )


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` so that Spark can split a skewed join key in ``rows`` across tasks.

    AQE skew handling only applies when both sides come directly from a shuffle, and a ``lookup`` that was just
    grouped by the join key would skip its shuffle. Passing it through a generator discards its known partitioning.
    """
    return rows.join(lookup.select(F.inline(F.array(F.struct("*")))), on, how)


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` have no match in ``existing``, treating nulls as equal."""
    existing = existing.selectExpr(*[f"`{key}` AS `_known_{key}`" for key in keys])
    return rows.join(
        existing,
        F.expr(" AND ".join(f"`{key}` <=> `_known_{key}`" for key in keys)),
        "left_anti",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda rows, df: rows.unionByName(df), dfs)
