"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The problem size depends only on the number of distinct piece sizes, not on the number of pieces.
NumPy's linear algebra routines are avoided because their threads stall for minutes under load.
"""

import numpy as np

# Column generation stops once the LP solution is provably within this relative gap of the optimum,
# or after this many pricing steps.
TOLERANCE = 1e-4
PRICING_STEPS = 16

_EPSILON = 1e-7

Pattern = dict[int, int]


def cutting_patterns(
    demand: dict[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return ``(pattern, count)`` pairs that pack exactly the pieces in ``demand`` into few bins.

    ``demand`` and each pattern map a size to a piece count. The LP solution is rounded down, then
    up where enough pieces remain. Any leftover pieces are packed greedily, largest first.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sizes])
    patterns, lp_counts = solve_lp_relaxation(sizes, remaining, capacity)

    solution = []

    def apply_pattern(pattern: np.ndarray, max_count: int) -> None:
        nonzero = np.flatnonzero(pattern)
        count = min(max_count, int((remaining[nonzero] // pattern[nonzero]).min()))
        if count > 0:
            remaining[nonzero] -= count * pattern[nonzero]
            solution.append(
                (dict(zip(sizes[nonzero].tolist(), pattern[nonzero].tolist())), count)
            )

    for pattern, count in zip(patterns, lp_counts):
        apply_pattern(pattern, int(count))
    for pattern in patterns[np.argsort(-(lp_counts % 1), kind="stable")]:
        apply_pattern(pattern, 1)
    while remaining.any():
        apply_pattern(
            _fill_largest_first(sizes, remaining, capacity), int(remaining.sum())
        )
    return solution


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (rows of counts per size) and fractional usage that minimize the bin count.

    The revised simplex method keeps one basic pattern per size. Its dual values price the sizes,
    and a knapsack subproblem finds patterns with negative reduced cost; none exist at the optimum.
    Every iterate is feasible, so the solver can stop early instead of waiting for slow convergence.
    """
    # Perturb the demand to keep the simplex method from cycling on degenerate solutions.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    basis = _SimplexBasis(perturbed_demand)
    for exhausted_idx, pattern in reversed(
        _greedy_patterns(sizes, perturbed_demand, capacity)
    ):
        basis.enter(pattern, exhausted_idx)
    lower_bound = (perturbed_demand * sizes).sum() / capacity
    for _ in range(PRICING_STEPS):
        candidates = find_best_patterns(sizes, basis.prices, capacity)
        lower_bound = max(
            lower_bound,
            basis.uses.sum() / (candidates * basis.prices).sum(axis=1).max(),
        )
        if basis.uses.sum() <= lower_bound * (1 + TOLERANCE):
            break
        basis.improve(candidates)
    return basis.patterns.astype(np.int64), np.maximum(basis.uses, 0)


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value patterns containing each size. ``sizes`` must be ascending.

    The overall best patterns tend to share one filler size, so the best patterns of up to two and
    up to three pieces are also included.
    """
    identity = np.eye(len(sizes))
    residuals = capacity - sizes
    remaining = np.arange(capacity + 1)[:, None] - sizes
    value = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    candidates = []
    for _ in range(2):
        options = np.where(remaining >= 0, prices + value[np.maximum(remaining, 0)], 0)
        improved_caps = np.flatnonzero(options.max(axis=1) > value)
        best_idx = options[improved_caps].argmax(axis=1)
        value[improved_caps] = options[improved_caps, best_idx]
        best_patterns[improved_caps] = (
            best_patterns[improved_caps - sizes[best_idx]] + identity[best_idx]
        )
        candidates.append(best_patterns[residuals] + identity)

    n_feasible = (remaining >= 0).sum(axis=1)
    for cap in range(sizes[0], capacity + 1):
        options = prices[: n_feasible[cap]] + value[remaining[cap, : n_feasible[cap]]]
        best_idx = options.argmax()
        if options[best_idx] > value[cap]:
            value[cap], best_patterns[cap] = (
                options[best_idx],
                best_patterns[cap - sizes[best_idx]] + identity[best_idx],
            )
    return np.concatenate([*candidates, best_patterns[residuals] + identity])


class _SimplexBasis:
    """State of the revised simplex method, initialized with one bin per piece."""

    def __init__(self, demand: np.ndarray):
        self.patterns = np.eye(len(demand))
        self._inverse = np.eye(len(demand))
        self.uses = demand.copy()
        self.prices = np.ones(len(demand))

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot in candidates while any reduces the bin count, up to as many pivots as sizes."""
        pattern_idx, size_idx = np.nonzero(candidates)
        counts = candidates[pattern_idx, size_idx]
        for _ in self.prices:
            values = np.bincount(pattern_idx, counts * self.prices[size_idx])
            if values.max() < 1 + _EPSILON:
                return
            self.enter(candidates[values.argmax()])

    def enter(self, pattern: np.ndarray, leaving: int | None = None) -> None:
        """Pivot a pattern into the basis. By default, the minimum ratio test picks ``leaving``."""
        nonzero = np.flatnonzero(pattern)
        direction = (self._inverse[:, nonzero] * pattern[nonzero]).sum(axis=1)
        if leaving is None:
            eligible = np.flatnonzero(direction > _EPSILON)
            leaving = eligible[(self.uses[eligible] / direction[eligible]).argmin()]

        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        affected = np.flatnonzero(np.abs(direction) > _EPSILON**2)
        self.uses[affected] -= step * direction[affected]
        self._inverse[affected] -= np.outer(direction[affected], pivot_row)
        self.patterns[leaving], self._inverse[leaving], self.uses[leaving] = (
            pattern,
            pivot_row,
            step,
        )
        self.prices -= ((pattern * self.prices).sum() - 1) * pivot_row


def _greedy_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Build a greedy initial solution as ``(size index, pattern)`` pairs.

    Each pattern exhausts the demand for its paired size, so no later pattern contains that size.
    """
    remaining, patterns = demand.copy(), []
    for _ in sizes:
        pattern = _fill_largest_first(
            sizes, np.ceil(remaining).astype(np.int64), capacity
        )
        nonzero = np.flatnonzero(pattern)
        exhausted_idx = nonzero[(remaining[nonzero] / pattern[nonzero]).argmin()]
        used = remaining[exhausted_idx] / pattern[exhausted_idx] * pattern[nonzero]
        remaining[nonzero] = np.maximum(remaining[nonzero] - used, _EPSILON**2)
        remaining[exhausted_idx] = 0
        patterns.append((exhausted_idx, pattern))
    return patterns


def _fill_largest_first(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(demand)
    while len(feasible := np.flatnonzero((sizes <= capacity) & (demand > pattern))):
        largest = feasible[-1]
        pattern[largest] = min(demand[largest], capacity // sizes[largest])
        capacity -= pattern[largest] * sizes[largest]
    return pattern
