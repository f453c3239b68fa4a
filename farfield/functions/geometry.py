"""SQL expressions for coordinates and Euclidean distances."""

from __future__ import annotations

import math
from collections.abc import Iterable

# Larger magnitudes are sentinels for missing values, not measurements.
MAX_MAGNITUDE = 1e9


def double(value: float | None) -> str:
    """Return a SQL literal that Spark parses to exactly this double."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def double_array_literal(values: Iterable[float]) -> str:
    """Return a SQL array literal of exact doubles."""
    return f"array({', '.join(map(double, values))})"


def coordinate_exprs(dim: int, coords: str = "coords") -> list[str]:
    """Return expressions for the first ``dim`` array elements, which are null if out of bounds."""
    return [f"get({coords}, {axis})" for axis in range(dim)]


def is_valid_coordinate(value: str, limit: float = MAX_MAGNITUDE) -> str:
    """Test whether ``abs(value) <= limit``. Spark orders NaN above every number, so NaN fails."""
    return f"abs({value}) <= {double(limit)}"


def is_valid_point(
    dim: int, coords: str = "coords", limit: float = MAX_MAGNITUDE
) -> str:
    """Test whether the array has exactly ``dim`` coordinates, all valid. The result is never null."""
    checks = [f"size({coords}) = {dim}"]
    checks += [
        is_valid_coordinate(value, limit) for value in coordinate_exprs(dim, coords)
    ]
    return f"coalesce({' AND '.join(checks)}, false)"


def squared_distance(a: Iterable[str], b: Iterable[str]) -> str:
    """Return the squared distance, summed left to right as in the kernels so that ties agree."""
    terms = (f"({p} - {q}) * ({p} - {q})" for p, q in zip(a, b, strict=True))
    return f"({' + '.join(terms)})"


def require_distance(d: float) -> float:
    """Validate that the neighborhood distance ``d`` is finite and positive, and return it as a float."""
    if d is None or not math.isfinite(d) or d <= 0:
        raise ValueError(f"the distance must be finite and positive, not {d!r}")
    return float(d)


def squared_distance_threshold(d: float) -> float:
    """Return the largest double whose square root is at most ``d``.

    Comparing a squared distance with this threshold is equivalent to comparing the distance with ``d``.
    """
    threshold = require_distance(d) * d
    while math.sqrt(threshold) > d:
        threshold = math.nextafter(threshold, 0.0)
    while math.sqrt(candidate := math.nextafter(threshold, math.inf)) <= d:
        threshold = candidate
    return threshold
