"""Column expressions for the bidding policy and for formatting bidding metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.functions.numeric import (
    ColumnLike,
    as_column,
    finite_or_null,
    holds,
    present,
)

# Bid when the click probability exceeds the threshold, at the floor price times the markup.
BID_THRESHOLD = 0.05
BID_MARKUP = 1.15
CREATIVE_TEMPLATE = (
    '<aside class="offer"><strong>{category}</strong> picks of the day</aside>'
)


def decide_bid(proba: ColumnLike = "proba", threshold: float = BID_THRESHOLD) -> Column:
    """Return whether the click probability strictly exceeds the threshold; false if null or NaN."""
    return holds(present(proba) > threshold)


def compute_bid_price(
    should_bid: ColumnLike,
    floor_price: ColumnLike = "floor_price",
    markup: float = BID_MARKUP,
) -> Column:
    """Return the bid price, or null if there is no bid or the floor price is missing."""
    return F.when(as_column(should_bid), present(floor_price) * markup)


def total_spend(
    should_bid: ColumnLike, floor_price: ColumnLike = "floor_price"
) -> Column:
    """Sum the bid prices of rows with a finite floor price, returning 0 if there are none."""
    return F.coalesce(
        F.sum(compute_bid_price(should_bid, finite_or_null(floor_price))), F.lit(0.0)
    )


def render_creative(category: ColumnLike, template: str = CREATIVE_TEMPLATE) -> Column:
    """Render ad markup, replacing the template's `{category}` with the uppercased category."""
    return F.replace(F.lit(template), F.lit("{category}"), F.upper(category))


def win_rate(bids: ColumnLike = "bids", total: ColumnLike = "total") -> Column:
    """Return bids per 100 auctions, rounded half-even to one decimal; 0 with no auctions."""
    return F.rint(as_column(bids) * 1000.0 / F.greatest(total, F.lit(1))) / 10


def format_percent(fraction: ColumnLike) -> Column:
    """Format a fraction as a percentage with one decimal, such as `6.2%`; null if not finite.

    Only exact ties round half-even. Multiplying by ten can round a nearby value to an apparent
    tie, so those cases are resolved by the product's rounding error, computed exactly from
    `8x + 2x`.
    """
    percent = finite_or_null(as_column(fraction) * 100)
    tenths = percent * 10
    rounding_error = (percent * 8 - tenths) + percent * 2
    correction = F.when(
        F.abs(tenths % 1) == 0.5, F.signum(rounding_error) / 4
    ).otherwise(0.0)
    rounded = F.rint(tenths + correction) / 10 + 0.0
    return F.when(percent.isNotNull(), F.format_string("%.1f%%", rounded))
