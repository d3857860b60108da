"""Classification thresholds and confusion matrix metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from holdfast.functions.shaping import alias_columns
from holdfast.settings import METRICS

# Candidate decision thresholds, in percent.
THRESHOLD_PERCENTS = range(10, 90)

CLASS_NAMES = {0: "No Churn", 1: "Churn"}


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to `decimal(38, 0)`, since products of counts can overflow 64 bits."""
    return count.cast("decimal(38, 0)")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide positive integers and round up, without floating-point error."""
    return call_function("div", numerator + denominator - 1, lit(denominator))


def tuned_prediction(score: Column, threshold: Column | float) -> Column:
    """Predict 1 if the score is at or above a tuned threshold."""
    return (score >= threshold).cast("int")


def default_prediction(score: Column, threshold: float) -> Column:
    """Predict 1 if churn is the more likely class; a score exactly at the threshold gives 0."""
    return (score > threshold).cast("int")


def floor_percent(score: Column) -> Column:
    """Return the largest integer p such that `score >= p / 100`.

    Flooring `100 * score` would be wrong: in floating point, 100 * 0.29 is slightly below 29.
    """
    rounded = rint(score * 100).cast("int")
    return rounded - (score < rounded / 100).cast("int")


def balanced_weight(churn: Column, num_members: int, num_churners: int) -> Column:
    """Return sample weights that give each class present an equal total and sum to n overall."""
    num_classes = (num_churners > 0) + (num_churners < num_members)
    class_size = (
        when(churn == 1, num_churners)
        .otherwise(num_members - num_churners)
        .cast("long")
    )
    return try_divide(lit(num_members), class_size * num_classes)


@dataclass(frozen=True, eq=False)
class ConfusionMatrix:
    """The four cells of a confusion matrix. Undefined metrics are 0."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def of(cls, struct_name: str) -> ConfusionMatrix:
        """Build a matrix from a struct column created by `as_struct`."""
        return cls(*(col(f"{struct_name}.{cell}") for cell in ("tp", "fp", "fn", "tn")))

    def as_struct(self) -> Column:
        return struct(*alias_columns(vars(self)))

    def swapped(self) -> ConfusionMatrix:
        """Return the matrix with the positive and negative classes swapped."""
        return ConfusionMatrix(tp=self.tn, fp=self.fn, fn=self.fp, tn=self.tp)

    @property
    def positives(self) -> Column:
        return self.tp + self.fn

    @property
    def negatives(self) -> Column:
        return self.fp + self.tn

    def metric(self, name: str) -> Column:
        numerator, denominator = self._fraction(name)
        return ratio_or_zero(numerator.cast("double"), denominator.cast("double"))

    def metrics(self, suffix: str = "") -> list[Column]:
        """Return precision, recall, F1 and balanced accuracy as named columns."""
        return [self.metric(name).alias(name + suffix) for name in METRICS]

    def exact_order(self, name: str) -> Column:
        """Return a sort key that orders matrices of the same population by a metric's exact value.

        Doubles lack the precision to distinguish adjacent fractions at about 100 million members.
        """
        numerator, denominator = self._fraction(name)
        if name == "balanced_accuracy":
            return numerator  # The denominator is constant for a given population.
        divisor = greatest(denominator, lit(1))
        scaled = to_wide_decimal(numerator) * 10**18
        return array(
            call_function("div", scaled, divisor),
            call_function("div", scaled % divisor * 10**18, divisor),
        )

    def _fraction(self, name: str) -> tuple[Column, Column]:
        match name:
            case "precision":
                return self.tp, self.tp + self.fp
            case "recall":
                return self.tp, self.positives
            case "f1":
                return self.tp * 2, self.tp + self.fp + self.positives
            case "balanced_accuracy":
                class_sizes = self.positives, self.negatives
                num_classes = sum((size > 0).cast("int") for size in class_sizes)
                positives, negatives = (
                    to_wide_decimal(greatest(size, lit(1))) for size in class_sizes
                )
                return (
                    self.tp * negatives + self.tn * positives,
                    num_classes * positives * negatives,
                )
        raise ValueError(f"unknown metric {name!r}")
