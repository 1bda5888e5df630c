"""Sequence packing plans computed from the histogram of piece lengths alone.

A *configuration* lists the piece lengths in one sequence. The cutting-stock linear program (Gilmore
and Gomory) minimizes the total number of sequences while covering the demand for every length. Its
size depends on the sequence capacity, not on the number of pieces.
"""

import math
from collections import Counter, defaultdict

import numpy as np

type Configuration = tuple[int, ...]

# Maximum fraction of a demand covered per step, and the price decay for covering the full demand.
_STEP, _RATE = 0.25, 0.008
# Optimality tolerance when pricing a configuration, in tokens.
_PRICING_SLACK = 0.25
_EPSILON = 1e-6


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly ``demand[length]`` of each length.

    The capacity is the last index of ``demand``. The LP solution is rounded down and the residual
    demand is solved again. Once that makes no progress, best-fit decreasing packs the remainder.
    """
    plan, remaining = Counter(), demand.copy()
    while remaining.any():
        rounded = {
            config: math.floor(amount + _EPSILON)
            for config, amount in solve_lp_relaxation(remaining).items()
        }
        if not any(rounded.values()):
            break
        plan.update(rounded)
        for config, count in rounded.items():
            np.subtract.at(remaining, list(config), count)
    return _pack_best_fit_decreasing(+plan, remaining)


def solve_lp_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Find fractional configuration counts that cover the demand, using multiplicative weights.

    Each length's price is initialized to the length itself. Each step adds some amount of the
    highest-value configuration containing the longest uncovered piece, which must be packed anyway.
    It then decays the price of each length used by the fraction of its demand covered, conserving
    scarce short pieces and favoring under-covered lengths. Fully covered lengths are priced at zero.
    """
    capacity = len(demand) - 1
    remaining = demand.astype(float)
    knapsack = _Knapsack(np.where(demand > 0, np.arange(capacity + 1.0), 0))
    amounts = defaultdict(float)
    for longest in range(capacity, 0, -1):
        while knapsack.prices[longest]:
            config = (longest, *sorted(knapsack.fill(capacity - longest), reverse=True))
            counts = Counter(config)
            step = max(
                1,
                math.floor(min(_STEP * demand[size] / counts[size] for size in counts)),
            )
            amount = min(step, *(remaining[size] / counts[size] for size in counts))
            amounts[config] += amount
            for length, count in counts.items():
                remaining[length] -= amount * count
                decay = math.exp(-_RATE * amount * count / demand[length])
                knapsack.prices[length] *= decay if remaining[length] > _EPSILON else 0
    return amounts


class _Knapsack:
    """Unbounded knapsack DP: ``value[capacity] = max(prices[length] + value[capacity - length])``.

    Prices only decrease, so stale entries remain upper bounds. Entries are recomputed lazily along
    the solution path until none of them is an overestimate.
    """

    def __init__(self, prices: np.ndarray):
        self.prices = prices
        self._worth = np.zeros(len(prices))
        for capacity in range(1, len(prices)):
            self._update(capacity)

    def fill(self, capacity: int) -> list[int]:
        """Return the lengths with the highest total value that fit within ``capacity``."""
        lengths = []
        while upper_bound := self._worth[capacity]:
            length = self._update(capacity)
            if self._worth[capacity] >= upper_bound - _PRICING_SLACK:
                lengths.append(length)
                capacity -= length
            elif lengths:
                capacity += lengths.pop()
        return lengths

    def _update(self, capacity: int) -> int:
        """Recompute one entry and return the best length, preferring the longest on ties."""
        prices = self.prices[capacity:0:-1]
        values = np.where(prices > 0, prices + self._worth[:capacity], 0)
        remaining_capacity = int(values.argmax())
        self._worth[capacity] = values[remaining_capacity]
        return capacity - remaining_capacity


def _pack_best_fit_decreasing(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Add each piece, longest first, to the fullest sequence it fits in, or start a new one."""
    capacity = len(remaining) - 1
    for length in np.repeat(np.arange(capacity + 1), remaining)[::-1].tolist():
        best_fit = max(
            (config for config in plan if sum(config) + length <= capacity),
            key=sum,
            default=(),
        )
        plan.update({best_fit: -1, (*best_fit, length): 1})
        if plan[best_fit] <= 0:
            del plan[best_fit]
    return plan
