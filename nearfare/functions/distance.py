"""Pair distances as plain Column expressions, so they run inside whole-stage codegen.

A pair row carries the query-side features under one prefix and the neighbour-side
features under another. ``side(prefix)`` turns a feature name into its Column.

The mixed distance weights each part by its share of fields:
``sqrt(sum (a_i - b_i)^2) * n/L + mismatches / L`` with ``n`` numeric fields,
``c`` categorical fields and ``L = n + c``. Each numeric difference is taken in
the column's own type (single precision for float columns) and then widened to
double; squares are summed in field order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Side = Callable[[str], Column]

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered numeric and categorical feature names; their order is the summation order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def total(self) -> int:
        return len(self.numeric) + len(self.categorical)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def numeric_weight(self) -> float:
        return len(self.numeric) / self.total


def features_from_schema(schema: T.StructType, exclude: Sequence[str] = ()) -> FeatureSpec:
    """Derive roles from column types: numbers are numeric features, strings categorical.

    Any other type is rejected rather than silently ignored.
    """
    numeric, categorical = [], []
    for field in schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, _NUMERIC_TYPES):
            numeric.append(field.name)
        elif isinstance(field.dataType, T.StringType):
            categorical.append(field.name)
        else:
            raise TypeError(f"feature {field.name!r} has unsupported type {field.dataType.simpleString()}")
    return FeatureSpec(tuple(numeric), tuple(categorical))


def prefixed(prefix: str) -> Side:
    return lambda name: F.col(f"{prefix}{name}")


def _sum(terms: Sequence[Column]) -> Column:
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def numeric_difference(a: Column, b: Column) -> Column:
    """``a - b`` in the operands' own type, then widened to double."""
    return (a - b).cast("double")


def squared_sum(names: Sequence[str], a: Side, b: Side) -> Column:
    terms = []
    for name in names:
        d = numeric_difference(a(name), b(name))
        terms.append(d * d)
    return _sum(terms) if terms else F.lit(0.0)


def euclidean(spec: FeatureSpec, a: Side, b: Side, weight: float | None = None) -> Column:
    """Euclidean distance over the numeric features times ``weight`` (default n/L)."""
    w = spec.numeric_weight if weight is None else weight
    return F.sqrt(squared_sum(spec.numeric, a, b)) * F.lit(w)


def mismatches(spec: FeatureSpec, a: Side, b: Side) -> Column:
    """Number of categorical features whose values differ (exact, case-sensitive)."""
    terms = [F.when(a(n) != b(n), F.lit(1)).otherwise(F.lit(0)) for n in spec.categorical]
    return _sum(terms) if terms else F.lit(0)


def categorical(spec: FeatureSpec, a: Side, b: Side) -> Column:
    """Mismatch count divided by the total field count L."""
    return mismatches(spec, a, b).cast("double") / F.lit(float(spec.total))


def mixed(spec: FeatureSpec, a: Side, b: Side) -> Column:
    """Weighted Euclidean part plus categorical mismatch part."""
    return euclidean(spec, a, b) + categorical(spec, a, b)


def weighted(spec: FeatureSpec, weights: dict[str, float], a: Side, b: Side) -> Column:
    """The mixed distance with each squared difference and each mismatch times its feature's weight."""
    squares = [numeric_difference(a(n), b(n)) * numeric_difference(a(n), b(n)) * F.lit(float(weights[n])) for n in spec.numeric]
    unequal = [F.when(a(n) != b(n), F.lit(float(weights[n]))).otherwise(F.lit(0.0)) for n in spec.categorical]
    return F.sqrt(_sum(squares or [F.lit(0.0)])) * F.lit(spec.numeric_weight) + _sum(unequal or [F.lit(0.0)]) / F.lit(float(spec.total))


def manhattan(spec: FeatureSpec, a: Side, b: Side, weight: float = 1.0) -> Column:
    """Sum of absolute numeric differences times ``weight``."""
    terms = [F.abs(numeric_difference(a(n), b(n))) for n in spec.numeric]
    total = _sum(terms) if terms else F.lit(0.0)
    return total if weight == 1.0 else total * F.lit(weight)


def cosine(spec: FeatureSpec, a: Side, b: Side) -> Column:
    """``1 - a.b / (|a| |b|)`` over the numeric features as doubles; null for a zero vector."""
    dot = _sum([a(n).cast("double") * b(n).cast("double") for n in spec.numeric])
    norm_a = F.sqrt(_sum([a(n).cast("double") * a(n).cast("double") for n in spec.numeric]))
    norm_b = F.sqrt(_sum([b(n).cast("double") * b(n).cast("double") for n in spec.numeric]))
    denominator = norm_a * norm_b
    return F.when(denominator != 0, F.lit(1.0) - dot / denominator)


def metric_distance(metric: str, spec: FeatureSpec, a: Side, b: Side) -> Column:
    """Distance used for neighbour search, by metric name.

    ``mixed``/``euclidean`` is the weighted mixed distance; ``manhattan`` and
    ``cosine`` replace its numeric part (weighted n/L) and keep the categorical part.
    """
    if metric in ("mixed", "euclidean"):
        return mixed(spec, a, b)
    if metric == "manhattan":
        return manhattan(spec, a, b, spec.numeric_weight) + categorical(spec, a, b)
    if metric == "cosine":
        return cosine(spec, a, b) * F.lit(spec.numeric_weight) + categorical(spec, a, b)
    raise ValueError(f"unknown metric {metric!r}")


# ---- array-valued features -------------------------------------------------

def vector_euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length numeric arrays, in double."""
    sq = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def vector_dot(a: Column, b: Column) -> Column:
    prod = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prod, F.lit(0.0), lambda acc, v: acc + v)


def vector_cosine(a: Column, b: Column) -> Column:
    """``1 - cosine similarity`` of two arrays; null when either is all zeros."""
    denominator = F.sqrt(vector_dot(a, a)) * F.sqrt(vector_dot(b, b))
    return F.when(denominator != 0, F.lit(1.0) - vector_dot(a, b) / denominator)
