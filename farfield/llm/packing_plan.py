"""Plan sequence packing using only the histogram of piece lengths.

A *pattern* gives the number of pieces of each length in one sequence. The configuration linear
program (LP) minimizes the number of sequences needed to cover the histogram, allowing fractional
pattern counts (Gilmore and Gomory, 1961). Its size depends on sequence capacity, not corpus size.

Any dual prices for the lengths give a lower bound on the optimum: the total price of all pieces
divided by the maximum pattern value, which is found by solving a knapsack problem. The solver
terminates only when the solution is close to that bound.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

Pattern = tuple[tuple[int, int], ...]

# The LP has converged once a cover is within this relative gap, or one sequence, of the lower bound.
OPTIMALITY_GAP = 0.0005

# Each update scales a weight by at most exp(RATE). At least UPDATES updates run between knapsack solves.
RATE, UPDATES = 0.5, 100

# The initial weights of new patterns together cover at most this fraction of a length's demand.
SEED_WEIGHT = 0.01

# Each step of the greedy warm start covers at most this fraction of a length's demand.
STEP_SIZE = 0.25

# Covering a length's entire demand scales its greedy price by exp(-LEARNING_RATE).
LEARNING_RATE = 0.005

# Initial greedy prices are length ** CONVEXITY: short pieces are easy to place, so they are worth less.
CONVEXITY = 1.005

# Recompute the knapsack table when a pattern's value falls short of it by more than this fraction.
TOLERANCE = 0.002

EPSILON = 1e-6


def knapsack_values(prices: np.ndarray) -> np.ndarray:
    """Return the optimal unbounded knapsack value for each capacity; ``prices`` is indexed by length."""
    dp_table = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        dp_table[capacity] = (prices[capacity:0:-1] + dp_table[:capacity]).max()
    return dp_table


def _backtrack_pattern(
    prices: np.ndarray, dp_table: np.ndarray, remaining: np.ndarray
) -> tuple[Pattern, bool]:
    """Return the best pattern containing the highest-priced length, and whether it is within tolerance of the table."""
    available_prices = prices.copy()
    counts = Counter()
    length = int(prices.argmax())
    free_space = len(prices) - 1
    shortfall = (1 - TOLERANCE) * (prices[length] + dp_table[free_space - length])
    while length:
        counts[length] += 1
        free_space -= length
        shortfall -= prices[length]
        if counts[length] >= remaining[length]:
            available_prices[length] = 0
        feasible_prices = available_prices[: free_space + 1]
        length = int(
            (
                (feasible_prices + dp_table[free_space::-1]) * (feasible_prices > 0)
            ).argmax()
        )
    return tuple(sorted(counts.items(), reverse=True)), shortfall <= 0


def _greedy_cover(demand: np.ndarray) -> dict[Pattern, float]:
    """Build an initial cover by repeatedly packing the fullest sequence containing the longest remaining piece.

    Each step solves a knapsack problem over the per-length prices, adds some amount of the resulting
    pattern, and decays each length's price by the fraction of its demand covered. Prices only
    decrease, so a stale knapsack table is an upper bound and is reused until a pattern falls short of it.
    """
    remaining = demand.astype(float)
    prices = np.arange(len(demand)) ** CONVEXITY * (demand > 0)
    dp_table = knapsack_values(prices)
    cover = Counter()
    while prices.any():
        pattern, within_tolerance = _backtrack_pattern(prices, dp_table, remaining)
        if not within_tolerance:
            dp_table = knapsack_values(prices)
            pattern, _ = _backtrack_pattern(prices, dp_table, remaining)
        step = max(
            1.0, min(STEP_SIZE * demand[length] / count for length, count in pattern)
        )
        step = min(step, *(remaining[length] / count for length, count in pattern))
        cover[pattern] += step
        for length, count in pattern:
            remaining[length] -= step * count
            prices[length] *= math.exp(-LEARNING_RATE * step * count / demand[length])
            if remaining[length] < EPSILON:
                prices[length] = 0
    return cover


def _round_down(cover: dict[Pattern, float], remaining: np.ndarray) -> Counter[Pattern]:
    """Round pattern counts down to integers, capped by ``remaining``, which is decremented in place."""
    plan = Counter()
    for pattern, amount in cover.items():
        plan[pattern] = int(
            min(
                amount + EPSILON,
                *(remaining[length] // count for length, count in pattern),
            )
        )
        for length, count in pattern:
            remaining[length] -= plan[pattern] * count
    return +plan


def _greedy_plan(demand: np.ndarray) -> Counter[Pattern]:
    remaining, plan = demand.copy(), Counter()
    while remaining[1:].any():
        plan += _round_down(_greedy_cover(remaining), remaining)
    return plan


def _find_improving_patterns(prices: np.ndarray, dp_table: np.ndarray) -> list[Pattern]:
    """Return the highest-value pattern containing each length, if its reduced cost is negative (value > 1)."""
    best_packings = [()]
    for capacity in range(1, len(prices)):
        feasible_prices = prices[: capacity + 1]
        length = int(
            (
                (feasible_prices + dp_table[capacity::-1]) * (feasible_prices > 0)
            ).argmax()
        )
        best_packings.append(
            (length, *best_packings[capacity - length]) if length else ()
        )
    lengths = np.flatnonzero((prices > 0) & (prices + dp_table[::-1] > 1)).tolist()
    length_counts = (
        Counter((length, *best_packings[-1 - length])) for length in lengths
    )
    return [tuple(sorted(counts.items(), reverse=True)) for counts in length_counts]


def _run_multiplicative_updates(
    cover: dict[Pattern, float], prices: np.ndarray, demand: np.ndarray, n_updates: int
) -> tuple[dict[Pattern, float], np.ndarray, np.ndarray]:
    """Return the cover and prices averaged over ``n_updates`` updates, and that cover's per-length coverage.

    A length's price rises while its demand is unmet, and a pattern's weight rises while its value
    exceeds the cost of one sequence. Each update takes an extragradient (look-ahead) step, without
    which the weights and prices would oscillate indefinitely (Nemirovski, 2004).
    """
    entries = [(i, *item) for i, pattern in enumerate(cover) for item in pattern]
    pattern_ids, lengths, counts = np.array(entries).T.copy()
    min_prices = (
        OPTIMALITY_GAP / 10 * np.arange(len(demand)) / len(demand) * (demand > 0)
    )

    def compute_coverage(weights: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, weights[pattern_ids] * counts, len(demand))

    def compute_factors(weights: np.ndarray, prices: np.ndarray) -> list[np.ndarray]:
        gains = np.bincount(
            pattern_ids, prices[lengths] * counts
        ) - 1, 1 - compute_coverage(weights) / np.maximum(demand, 1)
        return [np.exp(RATE * gain.clip(-1, 1)) for gain in gains]

    weights, mean_weights, mean_prices = np.fromiter(cover.values(), float), 0, 0
    for _ in range(n_updates):
        weight_factors, price_factors = compute_factors(weights, prices)
        weight_factors, price_factors = compute_factors(
            weights * weight_factors, prices * price_factors
        )
        weights, prices = weights * weight_factors, np.maximum(
            prices * price_factors, min_prices
        )
        mean_weights = mean_weights + weights / n_updates
        mean_prices = mean_prices + prices / n_updates
    return (
        dict(zip(cover, mean_weights.tolist())),
        mean_prices,
        compute_coverage(mean_weights),
    )


def _volume_lower_bound(demand: np.ndarray) -> float:
    """Return the volume lower bound, counting gaps below a threshold as waste (Martello and Toth, 1990)."""
    relative_sizes = np.arange(len(demand)) / (len(demand) - 1)
    waste = np.cumsum((demand[::-1] - demand) * relative_sizes)[: len(demand) // 2]
    return float(relative_sizes @ demand + waste.max())


def _dual_lower_bound(
    prices: np.ndarray, dp_table: np.ndarray, demand: np.ndarray
) -> float:
    """Return the dual lower bound, scaling each price by its best pattern's value so that no pattern exceeds 1."""
    prices = prices / np.maximum(prices + dp_table[::-1], EPSILON)
    return float(
        prices / np.maximum(prices + knapsack_values(prices)[::-1], EPSILON) @ demand
    )


def _is_within_gap(cover_size: float, lower_bound: float) -> bool:
    return cover_size - lower_bound <= max(OPTIMALITY_GAP * lower_bound, 1)


def solve_fractional_cover(
    demand: np.ndarray, initial_cover: dict[Pattern, int]
) -> tuple[dict[Pattern, float], float]:
    """Solve the LP with multiplicative weights, returning a cover and a lower bound close to its size.

    ``initial_cover`` can be any feasible cover. Between rounds of updates, a knapsack solve over the
    prices tightens the bound and adds improving patterns (column generation). The number of updates
    per round grows until the optimality gap is closed.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand).tolist()
    piece_counts = demand.tolist()
    prices = np.arange(len(demand)) / capacity * (demand > 0)
    cover, weights, lower_bound, n_updates = (
        dict(initial_cover),
        dict(initial_cover),
        _volume_lower_bound(demand),
        UPDATES,
    )
    while True:
        dp_table = knapsack_values(prices)
        lower_bound = max(lower_bound, _dual_lower_bound(prices, dp_table, demand))
        if _is_within_gap(sum(cover.values()), lower_bound):
            return cover, lower_bound
        new_patterns, slot_counts = (
            _find_improving_patterns(prices, dp_table),
            Counter(),
        )
        for pattern in new_patterns:
            slot_counts.update(dict(pattern))
        for pattern in new_patterns:
            seed = (
                SEED_WEIGHT
                * UPDATES
                / n_updates
                * min(
                    piece_counts[length] / slot_counts[length] for length, _ in pattern
                )
            )
            weights[pattern] = max(weights.get(pattern, 0), seed)
        weights, prices, coverage = _run_multiplicative_updates(
            weights, prices, demand, n_updates
        )

        # Restore feasibility by covering any unmet demand with single-length patterns.
        feasible_cover = Counter(weights)
        for length in lengths:
            if coverage[length] < piece_counts[length]:
                count = capacity // length
                feasible_cover[((length, count),)] += (
                    piece_counts[length] - coverage[length]
                ) / count
        if feasible_cover.total() < sum(cover.values()):
            cover = dict(feasible_cover.most_common())
        weights = {
            pattern: weight for pattern, weight in weights.items() if weight > EPSILON
        }
        n_updates += n_updates // 20


def plan_sequences(demand: np.ndarray) -> dict[Pattern, int]:
    """Return integer pattern counts that pack exactly ``demand[length]`` pieces of each length.

    The capacity is the last index of ``demand``. The fractional solution is rounded down, and the
    LP is solved again for the residual demand (Karmarkar and Karp, 1982). Each solve is warm-started
    from a greedy plan, and the smallest integer plan found in any iteration is returned.
    """
    remaining = demand.astype(np.int64)
    fixed_plan = Counter()
    remaining[0] = 0
    best_plan = residual_plan = _greedy_plan(remaining)
    while remaining.any():
        cover, lower_bound = solve_fractional_cover(remaining, residual_plan)
        if best_plan.total() <= fixed_plan.total() + math.ceil(lower_bound - EPSILON):
            break
        # If every count rounds down to zero, use each of the highest-weight patterns once.
        top_patterns = dict.fromkeys(list(cover)[: math.ceil(lower_bound / 2)], 1)
        fixed_plan += (
            _round_down(cover, remaining)
            or _round_down(top_patterns, remaining)
            or _round_down(residual_plan, remaining)
        )
        residual_plan = _greedy_plan(remaining)
        best_plan = min(best_plan, fixed_plan + residual_plan, key=Counter.total)
    return dict(best_plan)
