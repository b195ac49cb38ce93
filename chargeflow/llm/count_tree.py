"""An R-tree over points of group counts, for pairs of sets that may be alike.

The elements of a set are hashed into groups; the numbers per group are its point. Two
sets share at most the sum of the smaller count of each group. A node keeps the largest
counts and the smallest size below it, so the same sum bounds every pair of sets below
two nodes, and most of the tree is never opened.
"""

from __future__ import annotations

import numpy as np

from chargeflow._shipping import ship_by_value

ship_by_value(__name__)

GROUPS = 256
FAN_OUT = 16
PAIRS_AT_ONCE = 1 << 13


def group_counts(hashes: np.ndarray) -> np.ndarray:
    return np.bincount((hashes >> np.uint64(56)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def pack_counts(counts: np.ndarray) -> bytes:
    """One byte a count where all of them fit, else four."""
    return (counts.astype(np.uint8) if counts.max() < 256 else counts).tobytes()


def unpack_counts(packed) -> np.ndarray:
    """The points of many packed counts, one row each."""
    kinds = (np.uint8, np.int32)
    return np.array([np.frombuffer(p, dtype=kinds[len(p) > GROUPS]) for p in packed], dtype=np.int32).reshape(-1, GROUPS)


def may_be_alike(a: dict, b: dict, percent: int) -> np.ndarray:
    """False where no set below a and b can reach that similarity, or where all of them
    are known to be connected. With overlap o, o / (a + b - o) >= p means
    o >= p / (1 + p) * (a + b)."""
    overlap = np.minimum(a["counts"], b["counts"]).sum(axis=1)
    enough = overlap * (100 + percent) >= percent * (a["least"] + b["least"])
    sizes = (percent * a["least"] <= 100 * b["most"]) & (percent * b["least"] <= 100 * a["most"])
    connected = (a["first"] == b["last"]) & (a["last"] == b["first"])
    return enough & sizes & ~connected


class CountTree:
    """Trees over the rows of each key, packed by component and size."""

    def __init__(self, key: np.ndarray, component: np.ndarray, size: np.ndarray, counts: np.ndarray):
        self.order = np.lexsort((size, component, key))
        key, component, size = key[self.order], component[self.order], size[self.order]
        level = {"key": key, "first": component, "last": component, "least": size, "most": size, "counts": counts[self.order]}
        self.levels = [level | {"start": np.arange(len(key)), "end": np.arange(len(key))}]
        while len(level["key"]) > len(np.unique(level["key"])):
            new_key = np.flatnonzero(np.diff(level["key"], prepend=level["key"][0] - 1))
            place = np.arange(len(level["key"])) - np.repeat(new_key, np.diff(np.append(new_key, len(level["key"]))))
            start = np.flatnonzero(place % FAN_OUT == 0)
            reduced = {"key": level["key"][start], "start": start, "end": np.append(start[1:], len(place))}
            for name, ufunc in (("first", np.minimum), ("last", np.maximum), ("least", np.minimum), ("most", np.maximum), ("counts", np.maximum)):
                reduced[name] = ufunc.reduceat(level[name], start, axis=0)
            level = reduced
            self.levels.append(level)

    def pairs(self, percent: int):
        """Yield places (a, b) of rows with one key that may be alike, in batches."""
        top = np.arange(len(self.levels[-1]["key"]))
        waiting = [(len(self.levels) - 1, top, top)]
        while waiting:
            depth, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                waiting += [(depth, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
                continue
            level = self.levels[depth]
            pick = lambda rows: {k: v[rows] for k, v in level.items()}
            kept = may_be_alike(pick(a), pick(b), percent)
            a, b = a[kept], b[kept]
            if depth == 0:
                yield self.order[a], self.order[b]
            elif len(a):
                wide, high = level["end"][a] - level["start"][a], level["end"][b] - level["start"][b]
                n = wide * high
                inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                down = np.repeat(high, n)
                left = np.repeat(level["start"][a], n) + inner // down
                right = np.repeat(level["start"][b], n) + inner % down
                once = left < right if depth == 1 else left <= right
                waiting.append((depth - 1, left[once], right[once]))
