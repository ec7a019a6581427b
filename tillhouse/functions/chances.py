"""Exact probability functions that Spark does not provide."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName


def binomial_tail(
    successes: ColumnOrName, trials: ColumnOrName, prob: ColumnOrName
) -> Column:
    """Return the binomial upper tail P(X >= successes). Apply to aggregates, not to every row."""

    def upper_tail(k: int, n: int, p: float) -> float:
        if k <= 0 or p >= 1:
            return float(k <= n)
        if k > n or p <= 0:
            return 0.0
        if k <= n * p:
            return 1 - upper_tail(n - k + 1, n, 1 - p)
        log_binom_coeff = (
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        )
        term = math.exp(log_binom_coeff + k * math.log(p) + (n - k) * math.log1p(-p))
        total = 0.0
        while total + term > total:
            total += term
            term *= (n - k) / (k + 1) * p / (1 - p)
            k += 1
        return total

    @F.arrow_udf("double")
    def upper_tail_udf(k: pa.Array, n: pa.Array, p: pa.Array) -> pa.Array:
        return pa.array(
            map(upper_tail, k.to_pylist(), n.to_pylist(), p.to_pylist()), "double"
        )

    return upper_tail_udf(successes, trials, prob)
