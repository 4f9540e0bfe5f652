"""A suffix tree with constant-time longest common extensions."""

from __future__ import annotations

from functools import cached_property

import numpy as np


class SuffixTree:
    """Ukkonen's tree over a row of whole numbers, all above 0, closed by a 0.

    Edges sit in one dictionary, keyed by node and first symbol, so a tree takes
    time and memory in step with its text, whatever the alphabet.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.width = int(symbols.max(initial=0)) + 1
        text = [*symbols.tolist(), 0]
        end = len(text)
        edges: dict[int, int] = {}
        starts, ends, link = [0], [0], [0]
        width, node, edge, length, waiting = self.width, 0, 0, 0, 0
        for i, symbol in enumerate(text):
            waiting += 1
            fresh = 0  # inner node that still needs its suffix link
            while waiting:
                if not length:
                    edge = i
                slot = node * width + text[edge]
                below = edges.get(slot)
                if below is None:
                    edges[slot] = len(starts)
                    starts.append(i)
                    ends.append(end)
                    link.append(0)
                    if fresh:
                        link[fresh] = node
                        fresh = 0
                else:
                    start = starts[below]
                    span = ends[below] - start
                    if length >= span:  # the place lies further down
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if fresh:
                            link[fresh] = node
                        break
                    split = len(starts)
                    starts += start, i
                    ends += start + length, end
                    link += 0, 0
                    starts[below] = start + length
                    edges[slot] = split
                    edges[split * width + text[start + length]] = below
                    edges[split * width + symbol] = split + 1
                    if fresh:
                        link[fresh] = split
                    fresh = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self._spans = np.array(ends) - np.array(starts)
        self._slots = np.fromiter(edges.keys(), np.int64, len(edges))
        self._below = np.fromiter(edges.values(), np.int64, len(edges))

    @cached_property
    def _tour(self) -> tuple[np.ndarray, np.ndarray]:
        """Euler tour as text depths, and the place in it of each suffix's leaf."""
        order = np.argsort(self._slots)  # by parent, then by symbol
        parents = self._slots[order] // self.width
        children = self._below[order].tolist()
        first = np.searchsorted(parents, np.arange(len(self._spans) + 1)).tolist()
        spans, closed = self._spans.tolist(), self.size + 1
        depths, leaves = [], [0] * closed
        todo = [(0, 0)]
        while todo:
            node, depth = todo.pop()
            if node >= 0:
                depth += spans[node]
                a, b = first[node], first[node + 1]
                if a == b:
                    leaves[closed - depth] = len(depths)
                else:
                    for child in reversed(children[a + 1 : b]):
                        todo.append((child, depth))
                        todo.append((-1, depth))  # back at this node in between
                    todo.append((children[a], depth))
            depths.append(depth)
        return np.array(depths), np.array(leaves)

    @property
    def ranks(self) -> np.ndarray:
        """Alphabetical rank of each suffix, the empty one last in the row and first in rank."""
        leaves = self._tour[1]
        out = np.empty(len(leaves), np.int64)
        out[np.argsort(leaves)] = np.arange(len(leaves))
        return out

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` share with others at ``b`` from their start on.

        It is the depth of the leaves' lowest common ancestor, the least depth between
        them on the tour.  Each query looks at two overlapping stretches whose length is
        a power of two; queries are taken by that length, so one row of minima at a time
        is enough.
        """
        depths, leaves = self._tour
        low, high = np.minimum(leaves[a], leaves[b]), np.maximum(leaves[a], leaves[b]) + 1
        power = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.zeros(len(power), np.int64)
        for k in range(int(power.max(initial=-1)) + 1):
            now = np.flatnonzero(power == k)
            out[now] = np.minimum(depths[low[now]], depths[high[now] - (1 << k)])
            depths = np.minimum(depths[: -(1 << k)], depths[1 << k :])
        return out
