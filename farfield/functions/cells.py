"""SQL expressions for the outlier grid.

A cell's diagonal is half the neighborhood distance D. So every point of the 3x3 block around a
point lies within D of it, and no point outside the 7x7 block (9x9x9 in three dimensions) does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from farfield.functions.geometry import double, require_distance

CELL_AXES = ("cell_i", "cell_j", "cell_k")
CELL_COLUMNS_2D = CELL_AXES[:2]

# Leaves room to add and subtract indexes without overflowing a BIGINT.
MAX_CELL_INDEX = 2.0**62


def cell_side(d: float | str, dim: int = 2) -> str:
    """Return the cell side length for a constant distance or a per-row SQL distance expression."""
    distance = d if isinstance(d, str) else double(require_distance(d))
    return f"(({distance}) / {double(2 * math.sqrt(dim))})"


def cell_index(value: str, side: str) -> str:
    """Return the index of the half-open cell containing ``value``.

    Spark's ``floor`` turns NaN into 0 and clamps huge values, so those raise an error instead.
    The ``coalesce`` only marks the result as non-nullable. Without it, Spark infers different null
    filters for the two sides of a histogram self-join, and each side rescans the input.
    """
    scaled = f"({value}) / {side}"
    error_message = (
        "'a grid coordinate is missing, not finite or too large for this cell size'"
    )
    checked = f"IF(abs({scaled}) < {double(MAX_CELL_INDEX)}, floor({scaled}), raise_error({error_message}))"
    return f"coalesce({checked}, 0L)"


def outer_cell_radius(dim: int = 2) -> int:
    """Return the maximum cell offset, along one axis, of a point within distance D."""
    return math.ceil(2 * math.sqrt(dim))


def packed_key(indexes: Sequence[str], by: Sequence[str] = ()) -> str:
    """Pack a grid position and its group into one BIGINT join key, which Spark can radix-sort.

    Nearby positions in the same group never collide. Distant positions and different groups can,
    so a join on this key must also compare the positions and group columns themselves.
    """
    bits = 63 // len(indexes)
    parts = [
        f"shiftleft({index} & {2**bits - 1}L, {bits * axis})"
        for axis, index in enumerate(indexes)
    ]
    if by:
        parts.append(f"xxhash64({', '.join(by)})")
    return " ^ ".join(parts)


def is_definite_outlier(m: int | str, outer: str = "n7") -> str:
    """Test whether the outer block contains at most ``m`` points."""
    return f"({outer} <= {m})"


def is_uncertain(m: int | str, inner: str = "n3", outer: str = "n7") -> str:
    """Test whether the inner block contains at most ``m`` points while the outer block has more."""
    return f"({inner} <= {m} AND {outer} > {m})"


def outlier_class(m: int | str, inner: str = "n3", outer: str = "n7") -> str:
    """Classify a row as 'sure', 'uncertain' or 'inlier' from its block counts."""
    return (
        f"CASE WHEN {is_definite_outlier(m, outer)} THEN 'sure' "
        f"WHEN {is_uncertain(m, inner, outer)} THEN 'uncertain' ELSE 'inlier' END"
    )
