"""A context-tree weighting model of bytes, built from counts.

A byte is eight binary choices. Each choice has a node for every context depth,
from no byte before it to ``depth`` bytes, and each node estimates its next
choice from its counts (Krichevsky-Trofimov). How well a node codes what it has
seen, against the nodes one byte deeper, gives its weight in the mixture over
all depths. A choice whose deepest contexts weren't seen is mixed from the
others, so every text has a probability.

The tree grows with the corpus, so it is worked out in branches. A branch has
all grams with the same two bytes before the last one. Only the trunk, the
nodes with one byte of context or none, is common to them, and its size is fixed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Rows of a gram's last bytes: contexts of ``depth`` bytes and the byte after them, as one integer.
GRAM_BITS = 8
#: Places of trunk nodes: a byte of context, then a 1 and the choices made so far.
TRUNK = 1 << 2 * GRAM_BITS


def gram_keys(data: bytes, depth: int) -> np.ndarray:
    """For each byte from number ``depth`` on: it and the ``depth`` bytes before it, as one integer."""
    a = np.frombuffer(data, np.uint8).astype(np.int64)
    n = len(a) - depth
    key = a[:n].copy()
    for k in range(1, depth + 1):
        key <<= GRAM_BITS
        key |= a[k : n + k]
    return key


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, with small arguments shifted up; right to about 1e-10 from 0.5 on."""
    shift = np.ones_like(x)
    for k in range(6):
        shift *= np.where(x < 6, x + k, 1.0)
    y = np.where(x < 6, x + 6, x)
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


class Level(NamedTuple):
    """Nodes of one choice and context depth: their counts, their weight and the place of each one's parent."""

    one: np.ndarray
    n: np.ndarray
    weight: np.ndarray
    up: np.ndarray


def _weigh(one: np.ndarray, n: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """How well nodes code their choices with those below them, and the weight of each node by itself."""
    own = _log_gamma(one + 0.5) + _log_gamma(n - one + 0.5) - _log_gamma(n + 1) - np.log(np.pi)
    if below is None:
        return own, np.ones(len(n))
    both = np.logaddexp(own, below) + np.log(0.5)
    return both, np.exp(own + np.log(0.5) - both)


def _descend(above: np.ndarray, one: np.ndarray, n: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """From the parents' rows to the nodes' own: the mixed probability of a 1, what is added up so far, the weight left.

    A node that wasn't seen is as its parent.
    """
    _, added, left = above
    guess = (one + 0.5) / (n + 1)
    return np.where(n > 0, [added + left * guess, added + left * weight * guess, left * (1 - weight)], above)


def _levels(keys: np.ndarray, counts: np.ndarray, depth: int, k: int) -> tuple[np.ndarray, list[Level], np.ndarray, list[np.ndarray]]:
    """Choice ``k`` of whole branches: each gram's node, the levels from the deepest up, and the trunk nodes above with their sums."""
    chosen = (keys & 0xFF | 0x100) >> (GRAM_BITS - k)
    node, leaf = np.unique(keys >> GRAM_BITS << GRAM_BITS | chosen, return_inverse=True)
    one, n = (np.bincount(leaf, x, len(node)) for x in (counts * (keys >> (GRAM_BITS - 1 - k) & 1), counts))
    levels, below = [], None
    for d in range(depth, 1, -1):
        both, weight = _weigh(one, n, below)
        node, up = np.unique(node & ((1 << GRAM_BITS * d) - 1), return_inverse=True)
        levels.append(Level(one, n, weight, up))
        one, n, below = (np.bincount(up, x, len(node)) for x in (one, n, both))
    return leaf, levels, node, [one, n, below]


def trunk_sums(keys: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """What whole branches add to the trunk: ones, choices and how well the branches code them, a column for each node."""
    sums = np.zeros((3, TRUNK))
    for k in range(GRAM_BITS):
        _, _, node, found = _levels(keys, counts, depth, k)
        sums[:, node] = found
    return sums


def trunk(sums: np.ndarray) -> np.ndarray:
    """The trunk from the sums of all branches, as ``gram_logs`` takes it."""
    one, n, below = sums
    both, weight = _weigh(one, n, below)
    root = [x.reshape(-1, 1 << GRAM_BITS).sum(axis=0) for x in (one, n, both)]
    start = np.repeat([[0.5], [0.0], [1.0]], 1 << GRAM_BITS, axis=1)
    top = _descend(start, *root[:2], _weigh(*root)[1])
    return _descend(np.tile(top, 1 << GRAM_BITS), one, n, weight)


def gram_logs(keys: np.ndarray, counts: np.ndarray, depth: int, above: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's last byte after the others, for distinct grams of whole branches.

    Grams with a count of 0 teach nothing and get their probability from the others.
    """
    total = np.zeros(len(keys))
    for k in range(GRAM_BITS):
        leaf, levels, node, _ = _levels(keys, counts, depth, k)
        state = above[:, node]
        for level in reversed(levels):
            state = _descend(state[:, level.up], level.one, level.n, level.weight)
        one = state[0][leaf]
        total += np.log10(np.where(keys >> (GRAM_BITS - 1 - k) & 1, one, 1 - one))
    return total
