"""Univariate logistic regression using Newton's method, with one pass over the data per iteration."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.operators.totals import sum_batches
from shelflens.runtime import materialize

_MAX_STEPS = 200

# Newton's method converges quadratically, so the remaining error is about the square of the last step.
_STEP_TOLERANCE = 1e-5


def fit_logistic(
    df: DataFrame, predictor_col: str, trials: str, successes: str
) -> Column:
    """Fit by maximum likelihood and return the success probability as an expression over ``predictor_col``.

    If a threshold separates successes from failures, the likelihood has no unique finite maximum.
    The probability then falls back to the overall success rate, or null if there are no trials.
    """
    points_df = materialize(
        df.groupBy(F.expr(f"{predictor_col} AS x")).agg(
            F.sum(trials).alias("n"), F.sum(successes).alias("wins")
        )
    )
    stats = points_df.selectExpr(
        "sum(wins) / sum(n) AS share",
        "sum(x * n) / sum(n) AS middle",
        "max(x) - min(x) AS span",
        "min(if(wins > 0, x, NULL)) < max(if(wins < n, x, NULL)) "
        "AND min(if(wins < n, x, NULL)) < max(if(wins > 0, x, NULL)) AS overlap",
    ).first()
    if not stats.overlap:
        return F.lit(stats.share).cast("double")

    coefs = np.array([math.log(stats.share / (1 - stats.share)), 0])
    best_loglik = -math.inf
    step = np.zeros(2)
    for _ in range(_MAX_STEPS):
        loglik, gradient, neg_hessian = _evaluate_log_likelihood(
            points_df, coefs + step, stats.middle, stats.span
        )
        if loglik < best_loglik:
            step /= 2
        else:
            coefs, best_loglik = coefs + step, loglik
            step = np.linalg.lstsq(neg_hessian, gradient)[0]
        if np.abs(step).max() < _STEP_TOLERANCE:
            break
    else:
        raise RuntimeError(f"the logistic fit did not settle within {_MAX_STEPS} steps")
    intercept, slope = (coefs + step).tolist()
    return 1 / (
        1
        + F.exp(-intercept - slope / stats.span * (F.col(predictor_col) - stats.middle))
    )


def _evaluate_log_likelihood(
    points_df: DataFrame, coefs: np.ndarray, center: float, scale: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, gradient and negative Hessian at ``coefs``, for the centered and scaled predictor."""

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        x, n, successes = (batch[name].to_numpy() for name in ("x", "n", "wins"))
        design = np.stack([np.ones(len(x)), (x - center) / scale])
        logits = coefs @ design
        log_p = -np.logaddexp(0, -logits)
        log_q = -np.logaddexp(0, logits)
        neg_hessian = design * (n * np.exp(log_p + log_q)) @ design.T
        return np.r_[
            successes @ log_p + (n - successes) @ log_q,
            design @ (successes - n * np.exp(log_p)),
            neg_hessian.ravel(),
        ]

    totals = sum_batches(points_df, compute_partial_sums, (7,))
    return totals[0], totals[1:3], totals[3:].reshape(2, 2)
