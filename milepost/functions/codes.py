"""Labels for the incident feed's category and magnitude codes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions import ColumnOrName, as_column

# Stored labels for category codes 0 to 12 and magnitude codes 0 to 4, plus fallbacks for any other code.
CATEGORIES = (
    "Unknown",
    "Accident",
    "Fog",
    "Dangerous Conditions",
    "Rain",
    "Ice",
    "Jam",
    "Lane Closed",
    "Road Closed",
    "Road Works",
    "Wind",
    "Flooding",
    "Detour",
)
MAGNITUDES = ("Unknown", "Minor", "Moderate", "Major", "Undefined")
INVALID_CATEGORY = "Invalid Category"
INVALID_MAGNITUDE = "Invalid Magnitude"

# The ordinal magnitudes, in ascending order of severity.
SEVERITIES = ("Minor", "Moderate", "Major")


def decode_category(code: ColumnOrName) -> Column:
    """The label of a category code. An unknown or null code is ``Invalid Category``."""
    return _code_to_label(code, CATEGORIES, INVALID_CATEGORY)


def decode_magnitude(code: ColumnOrName) -> Column:
    """The label of a magnitude code. An unknown or null code is ``Invalid Magnitude``."""
    return _code_to_label(code, MAGNITUDES, INVALID_MAGNITUDE)


def severity(magnitude: ColumnOrName) -> Column:
    """Return the severity rank from 1 (Minor) to 3 (Major), or 0 for any other label."""
    return F.array_position(F.lit(list(SEVERITIES)), as_column(magnitude))


def _code_to_label(code: ColumnOrName, labels: Sequence[str], fallback: str) -> Column:
    return F.coalesce(
        F.get(F.lit(list(labels)), as_column(code).try_cast("int")), F.lit(fallback)
    )
