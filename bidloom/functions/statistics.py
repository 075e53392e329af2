"""Statistical expressions for model evaluation and drift detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.functions.numeric import ColumnLike, as_column

_MIN_LIKELIHOOD = 1e-15
# Below this value the Kolmogorov series converges slowly, and its limit is 1 to over fifty digits.
_KOLMOGOROV_FLAT_BELOW = 0.01
_KOLMOGOROV_TERMS = 60
_NEGLIGIBLE_P_VALUE = 1e-100


def logistic(margin: ColumnLike) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-as_column(margin)))


def logit(proba: ColumnLike) -> Column:
    """Convert a probability strictly between 0 and 1 to log odds."""
    return F.log(proba) - F.log1p(-as_column(proba))


def clipped_log_loss(likelihood: ColumnLike) -> Column:
    """Compute log loss from the observed outcome's likelihood, clipped to stay finite at 0."""
    return -F.log(F.greatest(likelihood, F.lit(_MIN_LIKELIHOOD)))


def log_loss_from_logit(margin: ColumnLike, label: ColumnLike) -> Column:
    """Compute log loss from log odds and a 0/1 label, without overflow or clipping."""
    margin = as_column(margin)
    softplus = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    return softplus - as_column(label) * margin


def ks_p_value(ks: ColumnLike, n: ColumnLike, m: ColumnLike) -> Column:
    """Compute the asymptotic p-value of a Kolmogorov-Smirnov statistic for sample sizes n and m."""
    n, m = as_column(n), as_column(m)
    z = F.try_divide(F.pow(ks, 2) * n * m, n + m)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_KOLMOGOROV_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc - 2 * F.pow(-1.0, k) * F.exp(-2 * k * k * z),
    )
    return (
        F.when((z < _KOLMOGOROV_FLAT_BELOW) | (series > 1), 1.0)
        .when(series < _NEGLIGIBLE_P_VALUE, 0.0)
        .otherwise(series)
    )


def js_term(p: Column, q: Column) -> Column:
    """Compute a category's Jensen-Shannon divergence term (Lin 1991) from its two proportions."""
    mean = (p + q) / 2
    kl_terms = [
        F.when(proba == 0, 0.0).otherwise(proba * F.log(proba / mean))
        for proba in (p, q)
    ]
    return (kl_terms[0] + kl_terms[1]) / 2


def js_distance(divergence: Column) -> Column:
    """Convert Jensen-Shannon divergence to distance, tolerating small negative rounding errors."""
    return F.sqrt(F.abs(divergence))
