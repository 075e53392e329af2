"""Column expressions that derive the click model's features and label from raw impressions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.functions.numeric import ColumnLike, as_column, flag


class Indicator(NamedTuple):
    """An equality check on a string column. `value` must be lowercase if `ignore_case` is set."""

    column: str
    value: str
    ignore_case: bool = False


INDICATORS = {
    "is_mobile": Indicator("device_type", "mobile", ignore_case=True),
    "intent_electronics": Indicator("segment", "electronics"),
    "intent_automotive": Indicator("segment", "automotive"),
    "is_shopping_site": Indicator("site_category", "shopping"),
}

PRICE_COL = "ad_spend_cpm"
USER_CTR_COL = "historical_user_ctr"
LABEL_COL = "is_clicked"
NUMERIC_FEATURES = (PRICE_COL, USER_CTR_COL)
BINARY_FEATURES = ("is_peak_hour", *INDICATORS)
MODEL_FEATURES = NUMERIC_FEATURES + BINARY_FEATURES
CLICK_COUNT_COLS = ("impressions", "labelled", "clicks")

# Expected values of the raw categorical columns. Devices are compared after lowercasing.
SEGMENTS = ("electronics", "automotive", "general")
DEVICES = ("mobile", "desktop", "tablet")
SITE_CATEGORIES = ("news", "shopping", "social", "video")


def peak_hour_flag(
    hour: ColumnLike, start_hour: int = 17, end_hour: int = 21
) -> Column:
    """Return 1 if the hour is in the peak range (inclusive), and 0 otherwise or if null."""
    return flag(as_column(hour).between(start_hour, end_hour))


def indicator_flags(
    indicators: Mapping[str, Indicator] = INDICATORS,
) -> dict[str, Column]:
    """Build a 0/1 column for each indicator. Values are not trimmed, and null maps to 0."""
    return {
        name: flag((F.lower(column) if ignore_case else F.col(column)) == value)
        for name, (column, value, ignore_case) in indicators.items()
    }


def is_labelled(label: ColumnLike = LABEL_COL) -> Column:
    """Return whether the label is a known outcome (0 or 1)."""
    return as_column(label).isin(0, 1)


def is_click(label: ColumnLike = LABEL_COL) -> Column:
    """Return whether the label indicates a click."""
    return as_column(label) == 1


def click_counts() -> list[Column]:
    """Return the `impressions`, `labelled` and `clicks` aggregate expressions."""
    counts = (F.count("*"), F.count_if(is_labelled()), F.count_if(is_click()))
    return [count.alias(name) for count, name in zip(counts, CLICK_COUNT_COLS)]


def click_rate() -> Column:
    """Compute clicks per labelled row from `click_counts`; null if no rows are labelled."""
    return F.try_divide("clicks", "labelled")
