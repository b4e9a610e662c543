"""Plan how pieces of given lengths share sequences, by column generation.

The linear program over patterns (how many pieces of each length go into one
sequence) starts from one pattern per length. A knapsack over the lengths, priced
with the program's dual values, yields the pattern that helps most, until none
does. Rounded down, the patterns place nearly all pieces; the few that remain
are placed one by one.
"""

from __future__ import annotations

import numpy as np


def _best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price; ``prices[i]`` belongs to length ``i + 1``."""
    value, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for used in range(1, room + 1):
        gains = value[used - 1 :: -1][: len(prices)] + prices[:used]
        best = int(np.argmax(gains))
        if gains[best] > value[used - 1] + 1e-12:
            value[used], last[used] = gains[best], best + 1
        else:
            value[used] = value[used - 1]
    pattern, used = np.zeros(room, np.int64), room
    while used:
        if last[used]:
            pattern[last[used] - 1] += 1
            used -= last[used]
        else:
            used -= 1
    return value[room], pattern


def plan_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every piece has exactly one place.

    ``demand[i]`` pieces have length ``i + 1``, and a sequence has room for
    ``len(demand)``. A pattern lists its number of pieces of each length.
    """
    room, rest, plan = len(demand), demand.astype(np.int64).copy(), []
    lengths = np.flatnonzero(demand)
    if len(lengths):
        basis = np.diag(room // (lengths + 1)).astype(float)
        amounts = demand[lengths] / np.diag(basis)
        while True:
            duals = np.linalg.solve(basis.T, np.ones(len(lengths)))
            prices = np.zeros(room)
            prices[lengths] = duals
            value, pattern = _best_pattern(prices, room)
            if value <= 1 + 1e-7:
                break
            step = np.linalg.solve(basis, pattern[lengths].astype(float))
            ratio = np.where(step > 1e-9, np.maximum(amounts, 0) / np.where(step > 1e-9, step, 1), np.inf)
            out = int(np.argmin(ratio))
            basis[:, out] = pattern[lengths]
            amounts = np.linalg.solve(basis, demand[lengths].astype(float))
        for column, amount in zip(basis.T, np.floor(amounts + 1e-7).astype(np.int64), strict=True):
            pattern = np.zeros(room, np.int64)
            pattern[lengths] = np.round(column).astype(np.int64)
            used = pattern > 0
            amount = min(int(amount), int((rest[used] // pattern[used]).min()))
            if amount > 0:
                plan.append((pattern, amount))
                rest -= amount * pattern
    while rest.any():
        pattern, left = np.zeros(room, np.int64), room
        while (fits := np.flatnonzero(rest[:left])).size:
            pattern[fits[-1]] += 1
            rest[fits[-1]] -= 1
            left -= int(fits[-1]) + 1
        plan.append((pattern, 1))
    return plan
