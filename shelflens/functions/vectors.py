"""Vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    )


def length(vector: str) -> Column:
    """Compute the L2 norm, avoiding overflow and underflow from squaring."""
    return F.expr(_l2_norm(vector))


def distance(left: str, right: str) -> Column:
    return length(f"zip_with({left}, {right}, (x, y) -> x - y)")


def unit(vector: str) -> Column:
    """L2-normalize the vector. A zero vector stays zero, so its cosine similarity with any vector is 0."""
    normalize = f"norm -> if(norm = 0, {vector}, transform({vector}, x -> x / norm))"
    return F.expr(f"transform(array({_l2_norm(vector)}), {normalize})[0]")


def to_single_precision(vector: str) -> Column:
    """Cast to float to halve shuffle size. Cosine similarity of unit vectors changes by less than 0.0000002."""
    return F.expr(f"CAST({vector} AS array<float>)")


def fingerprint(value: str) -> Column:
    """Return a 128-bit hash as a string, for use as a compact key when grouping identical vectors."""
    return F.expr(
        f"concat_ws('-', hex(xxhash64(1, {value})), hex(xxhash64(2, {value})))"
    )


def _l2_norm(vector: str) -> str:
    return f"aggregate({vector}, 0D, (total, x) -> hypot(total, x))"
