"""Suffix trees of word sequences, with the length that two suffixes share in constant time.

The tree is built from left to right in linear time (Ukkonen).  A walk around it
notes the depth of the lowest branching node between every two neighbouring
leaves; the lowest common ancestor of two leaves is the shallowest node noted
between them, which a table of minima over power-of-two stretches gives at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _grow(symbols: Sequence[int], width: int) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Children by ``node * width + first symbol``, start and stop of each node's edge, and the leaves by suffix.

    The last symbol must occur nowhere else, so that every suffix ends in a leaf."""
    children: dict[int, int] = {}
    starts, stops, links, leaves = [0], [0], [0], []
    node = edge = matched = waiting = 0
    end = len(symbols)
    for at, symbol in enumerate(symbols):
        unlinked = 0
        waiting += 1
        while waiting:
            if not matched:
                edge = at
            key = node * width + symbols[edge]
            child = children.get(key)
            above = node
            if child is not None:
                span = min(stops[child], at + 1) - starts[child]
                if matched >= span:
                    node, edge, matched = child, edge + span, matched - span
                    continue
                first = starts[child]
                if symbols[first + matched] == symbol:
                    matched += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                # The suffixes part inside this edge.
                above = len(starts)
                starts.append(first)
                stops.append(first + matched)
                links.append(0)
                children[key] = above
                starts[child] = first + matched
                children[above * width + symbols[first + matched]] = child
                key = above * width + symbol
            children[key] = len(starts)
            leaves.append(len(starts))
            starts.append(at)
            stops.append(end)
            links.append(0)
            if unlinked:
                links[unlinked] = above
            unlinked = above
            waiting -= 1
            if node:
                node = links[node]
            elif matched:
                matched -= 1
                edge = at - waiting + 1
    return children, starts, stops, leaves


class SuffixTree:
    """The suffixes of ``symbols`` (whole numbers from 1) in order, and what they share.

    ``rank[k]`` is the place of suffix ``k`` among all in ascending order; the empty
    suffix ``len(symbols)`` is the smallest."""

    def __init__(self, symbols: Sequence[int]) -> None:
        width = max(symbols, default=0) + 1
        children, starts, stops, leaves = _grow([*symbols, 0], width)
        suffix = dict(zip(leaves, range(len(leaves)), strict=True))
        below: dict[int, list[int]] = {}
        for key in sorted(children, reverse=True):
            below.setdefault(key // width, []).append(children[key])
        order, shared = [], []
        walk = [(child, 0) for child in below[0]]
        fork = 0
        while walk:
            node, depth = walk.pop()
            # Depth only rises on the way down, so the first node after a leaf hangs on the common ancestor.
            if fork is None:
                fork = depth
            if node in suffix:
                order.append(suffix[node])
                shared.append(fork)
                fork = None
            else:
                depth += stops[node] - starts[node]
                walk += [(child, depth) for child in below[node]]
        self.rank = np.empty(len(order), dtype=np.int64)
        self.rank[order] = np.arange(len(order))
        self._minima = [np.array(shared, dtype=np.int32)]
        step = 1
        while 2 * step <= len(order):
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes ``left[k]`` and ``right[k]``, which must differ, have in common from their start."""
        a, b = self.rank[left], self.rank[right]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level).tolist():
            here = np.flatnonzero(level == k)
            minima = self._minima[k]
            out[here] = np.minimum(minima[low[here]], minima[high[here] - (1 << k)])
        return out
