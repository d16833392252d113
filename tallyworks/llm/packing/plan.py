"""Compute a bin-packing plan for sequences using only the histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin packing can be solved within
1 + epsilon in linear time" (1981):

1. Sort large pieces into equal-sized groups and round each length up to its group's maximum.
2. Solve a linear program for the number of sequences that use each configuration of the rounded lengths.
3. Replace the rounded pieces with the actual ones, which frees some capacity.
4. Pack the small pieces, and the few large ones left after rounding the LP solution down, using
   best-fit decreasing.

Sequences with the same layout are handled as a single run, so runtime and plan size are bounded
by the capacity and the number of groups, regardless of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

GROUPS = 192
# Pieces up to this fraction of the sequence capacity are treated as small.
SMALL_PIECE_FRACTION = 0.25
# The LP solver stops once it is provably within this relative gap of the optimum, or within one sequence.
OPTIMALITY_GAP = 1e-4

_STEPS_PER_LENGTH = 50
_EPSILON = 1e-9


class Placement(NamedTuple):
    """An assignment of `pieces` equal-length pieces to sequences, starting at `first_rank` within that length.

    Consecutive sequences from `first_sequence` each receive `per_sequence` pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Run(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int

    def split(self, count: int) -> tuple["_Run", "_Run"]:
        return self._replace(sequences=count), _Run(
            self.room, self.first + count, self.sequences - count
        )


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = GROUPS,
    small_share: float = SMALL_PIECE_FRACTION,
) -> list[Placement]:
    """Compute placements for all pieces. `histogram` maps each length to its piece count."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    plan = _PackingPlan(capacity)
    large_counts = {
        length: count
        for length, count in histogram.items()
        if length > small_share * capacity
    }
    if grouped := _build_linear_groups(large_counts, groups):
        lengths = np.array([group[0][0] for group in grouped])
        demand = np.array([sum(count for _, count in group) for group in grouped])
        for configuration, num_sequences in _choose_configurations(
            lengths, demand, capacity
        ):
            plan.fill_slots(
                num_sequences,
                [
                    grouped[group]
                    for group in np.repeat(range(len(grouped)), configuration)
                ],
            )
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan.placements


def _build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> list[deque[tuple[int, int]]]:
    """Split pieces into equal-sized groups, each holding (length, count) pairs in descending length order."""
    group_size = -(-sum(histogram.values()) // groups)
    free_slots = 0
    grouped = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                grouped.append(deque())
                free_slots = group_size
            num_assigned = min(count, free_slots)
            grouped[-1].append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return grouped


def _choose_configurations(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return each selected configuration (piece counts per group) with its integer number of sequences.

    Uses column generation (Gilmore and Gomory, 1961). The solution stays feasible at every iteration.
    """
    basis = np.diag(capacity // lengths)
    inverse = np.linalg.inv(basis)
    for _ in range(_STEPS_PER_LENGTH * len(lengths)):
        primal = inverse @ demand
        dual_prices = inverse.sum(axis=0)
        entering = _solve_pricing_problem(lengths, dual_prices, capacity)
        lower_bound = primal.sum() / (dual_prices @ entering)
        if primal.sum() - lower_bound <= max(OPTIMALITY_GAP * lower_bound, 1):
            break
        direction = inverse @ entering
        leaving = np.where(
            direction > _EPSILON, primal / np.maximum(direction, _EPSILON), np.inf
        ).argmin()
        basis[:, leaving] = entering
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving] = pivot_row

    selected, remaining_demand = [], demand.copy()
    for configuration, fractional_count in zip(basis.T, np.linalg.solve(basis, demand)):
        used = configuration > 0
        num_sequences = min(
            int(fractional_count + _EPSILON),
            int((remaining_demand[used] // configuration[used]).min()),
        )
        if num_sequences > 0:
            selected.append((configuration, num_sequences))
            remaining_demand -= num_sequences * configuration
    return selected


def _solve_pricing_problem(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the piece counts per group that maximize one sequence's total dual price."""
    best_value = np.zeros(capacity + 1)
    for length, price in zip(lengths[::-1].tolist(), dual_prices[::-1].tolist()):
        if price > best_value[length]:
            for _ in range(capacity // length):
                np.maximum(
                    best_value[length:],
                    best_value[:-length] + price,
                    out=best_value[length:],
                )
    configuration = np.zeros(len(lengths), np.int64)
    remaining = capacity
    while best_value[remaining] > 0:
        group = np.where(
            lengths <= remaining,
            best_value[np.maximum(remaining - lengths, 0)] + dual_prices,
            -np.inf,
        ).argmax()
        configuration[group] += 1
        remaining -= lengths[group]
    return configuration


class _PackingPlan:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self._capacity, self._sequences = capacity, 0
        self._runs_by_room: list[_Run] = []

    def fill_slots(
        self, num_sequences: int, slots: list[deque[tuple[int, int]]]
    ) -> None:
        """Allocate new sequences and assign each one a piece from every group in `slots`."""
        runs = [self._start(num_sequences)]
        for group in slots:
            pending_runs, runs = runs, []
            for run in pending_runs:
                while run.sequences:
                    length, count = group.popleft()
                    target_run, run = run.split(min(count, run.sequences))
                    runs.append(self._place(target_run, length, 1))
                    if count > target_run.sequences:
                        group.appendleft((length, count - target_run.sequences))
        self._keep(*runs)

    def best_fit(self, length: int, count: int) -> None:
        """Apply best-fit in bulk. Matches piece-by-piece placement, as the best sequence stays best while pieces fit."""
        while count:
            best_index = bisect_left(self._runs_by_room, (length,))
            if best_index < len(self._runs_by_room):
                run = self._runs_by_room.pop(best_index)
            else:
                run = self._start(max(count // (self._capacity // length), 1))
            per_sequence = min(run.room // length, count)
            target_run, remaining_run = run.split(
                min(run.sequences, count // per_sequence)
            )
            self._keep(self._place(target_run, length, per_sequence), remaining_run)
            count -= per_sequence * target_run.sequences

    def _start(self, num_sequences: int) -> _Run:
        self._sequences += num_sequences
        return _Run(self._capacity, self._sequences - num_sequences, num_sequences)

    def _place(self, run: _Run, length: int, per_sequence: int) -> _Run:
        num_pieces = per_sequence * run.sequences
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length, self.placed[length], num_pieces, run.first, per_sequence, offset
            )
        )
        self.placed[length] += num_pieces
        return run._replace(room=run.room - per_sequence * length)

    def _keep(self, *runs: _Run) -> None:
        for run in runs:
            if run.room and run.sequences:
                insort(self._runs_by_room, run)
