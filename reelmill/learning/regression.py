"""Linear models that are fitted in one aggregation and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The penalty is not scaled by the sample size, so it carries roughly the weight of this many examples.
RIDGE_PENALTY = 1.0


def fit_linear(
    examples: DataFrame,
    label: Column,
    features: Sequence[Column],
    prior: Column,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a ridge regression of the residual `label - prior` on `features` and return `prior` plus its prediction.

    The same model is used at any sample size: predictions stay close to `prior` with few examples and equal it with none.
    """
    terms = [F.lit(1.0), *features]
    columns = [
        column.cast("double").alias(f"x{index}")
        for index, column in enumerate([*terms, label - prior])
    ]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = examples.select(F.lit(weight).alias("weight"), *columns).selectExpr(
        *(f"zeroifnull(sum(weight * x{a} * x{b}))" for a, b in pairs)
    )
    moments = np.zeros((len(columns), len(columns)))
    for (a, b), moment in zip(pairs, sums.first(), strict=True):
        moments[a, b] = moments[b, a] = moment
    coefficients = np.linalg.solve(
        moments[:-1, :-1] + RIDGE_PENALTY * np.eye(len(terms)), moments[:-1, -1]
    )
    return sum(
        (
            float(coefficient) * term
            for coefficient, term in zip(coefficients, terms, strict=True)
        ),
        prior,
    )
