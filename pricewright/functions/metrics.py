"""Log-price target transforms and regression metrics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.numbers import is_finite

# Avoid division by zero in SMAPE, with either a lower bound on the denominator or an additive epsilon.
SMAPE_FLOOR = 1e-9
SMAPE_EPSILON = 1e-8


def has_log_price(price: Column) -> Column:
    return is_finite(price) & (price > -1)


def log_price(price: Column) -> Column:
    """Return ``ln(1 + price)``, or null if the result is not finite."""
    return F.when(has_log_price(price), F.log1p(price))


def price_from_log(log_value: Column) -> Column:
    return F.expm1(log_value)


def floor_at_zero(price: Column) -> Column:
    """Clip negative prices to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(price < 0, 0.0).otherwise(price)


@dataclass(frozen=True)
class Metric:
    """An error metric that applies ``finish`` to the mean per-row loss. Calling it returns the aggregate expression.

    The two steps are separate so training curves can aggregate partial loss sums before applying ``finish``.
    """

    loss: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda mean_loss: mean_loss

    def __call__(self, actual: Column, predicted: Column) -> Column:
        return self.finish(F.avg(self.loss(actual, predicted)))


def _build_smape_metric(safe_denominator: Callable[[Column], Column]) -> Metric:
    return Metric(
        lambda y, p: F.abs(y - p) / safe_denominator((F.abs(y) + F.abs(p)) / 2),
        lambda mean_loss: 100 * mean_loss,
    )


smape = _build_smape_metric(
    lambda denominator: F.greatest(denominator, F.lit(SMAPE_FLOOR))
)
smape_additive = _build_smape_metric(lambda denominator: denominator + SMAPE_EPSILON)
smape_of_logs = Metric(
    lambda y, p: smape.loss(price_from_log(y), price_from_log(p)), smape.finish
)
mae = Metric(lambda y, p: F.abs(y - p))
rmse = Metric(lambda y, p: (y - p) * (y - p), F.sqrt)
