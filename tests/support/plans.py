"""Helpers for inspecting Spark physical plans."""

import re

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def is_valid_plan(df: DataFrame) -> bool:
    """Check that no operator is marked ``!``, which Spark adds when a required input column has been pruned."""
    return not re.search(r"- (\*\(\d+\) )?!", get_physical_plan(df))
