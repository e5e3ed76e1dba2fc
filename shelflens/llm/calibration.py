"""Select the score threshold that best separates two classes of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_best_threshold(
    df: DataFrame, score: Column, is_positive: Column, step: float, balanced: bool
) -> float | None:
    """Return the multiple of ``step`` for which ``score >= threshold`` predicts ``is_positive`` with the fewest errors.

    With ``balanced``, both classes are weighted equally regardless of their row counts. Ties go to the
    middle threshold, which leaves a margin on both sides. All rows are used, but only a histogram is
    collected to the driver, so the score must have a bounded range. Returns None unless both classes
    are present.
    """
    histogram = (
        df.groupBy(F.floor(score / step).alias("bin"), is_positive.alias("is_high"))
        .count()
        .dropna()
        .collect()
    )
    if len({row.is_high for row in histogram}) < 2:
        return None
    bins, classes, counts = np.array(histogram, np.int64).T
    class_counts = np.zeros((2, np.ptp(bins) + 2))
    class_counts[classes, bins - bins.min() + 1] = counts
    true_negatives, false_negatives = class_counts.cumsum(axis=1) / (
        class_counts.sum(axis=1, keepdims=True) if balanced else 1
    )
    errors = false_negatives + (true_negatives[-1] - true_negatives)
    best_indices = np.flatnonzero(errors == errors.min())
    return float((bins.min() + best_indices[len(best_indices) // 2]) * step)
