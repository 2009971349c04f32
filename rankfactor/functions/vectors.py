"""Dense-vector expressions over ``array<double>`` columns.

Vectors in this library are fixed-length ``array<double>`` columns.  Every
helper here builds a plain Catalyst expression, so the arithmetic runs
inside whole-stage code generation on the executors.  When the length K is
known (it always is for a factor model) the expressions are unrolled into K
scalar terms: that keeps them out of the interpreted higher-order-function
path and avoids recomputing a shared sub-expression once per element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this length the unrolled form makes very wide generated code; the
# higher-order-function form is used instead.
UNROLL_LIMIT = 128


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def of_length(v: Column, k: int | None) -> Column:
    """``v``, or an error when it has not ``k`` elements."""
    if k is None:
        return v
    return F.when(F.size(v) == k, v).otherwise(F.raise_error(F.lit(f"expected a vector of length {k}")))


def dot(a: Column | str, b: Column | str, k: int | None = None) -> Column:
    """Inner product of two vectors of length ``k``.

    With ``k`` given and small, the product is the sum ``a[0]*b[0] + ...``;
    otherwise it is an ``aggregate`` over ``zip_with``.  With ``k`` given, vectors
    of another length fail.
    """
    a, b = _col(a), _col(b)
    if k is not None and 0 < k <= UNROLL_LIMIT:
        total = a[0] * b[0]
        for i in range(1, k):
            total = total + a[i] * b[i]
        return F.when((F.size(a) == k) & (F.size(b) == k), total).when(
            a.isNotNull() & b.isNotNull(), F.raise_error(F.lit(f"expected vectors of length {k}")).cast("double"))
    a, b = of_length(a, k), of_length(b, k)
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def scale(v: Column | str, factor: Column, k: int) -> Column:
    """``factor * v`` element by element."""
    v = _col(v)
    if k <= UNROLL_LIMIT:
        return F.array(*[factor * v[i] for i in range(k)])
    return F.transform(v, lambda x: factor * x)


def sum_vectors(values, k: int) -> Column:
    """Aggregate: the element-wise sum of a vector expression over a group.

    ``values`` is a function from the component index to the scalar
    expression for that component, so each component becomes its own
    ``sum``; Spark combines these partially on the map side before the
    shuffle, which keeps hot groups cheap.
    """
    return F.array(*[F.sum(values(i)) for i in range(k)])


def projected_step(f: Column | str, g: Column | str, shrink: float, rate: float, k: int) -> Column:
    """``max(0, shrink * f + rate * g)`` element by element."""
    f, g = _col(f), _col(g)
    zero = F.lit(0.0)
    if k <= UNROLL_LIMIT:
        return F.array(*[F.greatest(zero, F.lit(shrink) * f[i] + F.lit(rate) * g[i]) for i in range(k)])
    return F.zip_with(of_length(f, k), of_length(g, k), lambda x, y: F.greatest(zero, F.lit(shrink) * x + F.lit(rate) * y))


def all_finite(v: Column | str) -> Column:
    """True when every element is a finite number."""
    return F.forall(_col(v), lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
