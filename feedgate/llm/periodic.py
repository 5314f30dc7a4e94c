"""Stretches of a text that repeat a phrase over and over.

A run is a longest stretch of words in which words ``period`` places apart are
the same. A suffix automaton of the text has a state for every class of phrases
that end at the same places, and its suffix links form a tree: the way from a
whole prefix up to the root passes all phrases that end where it ends.
Words are taken one after the other. Each recolours that way with its own
place, after reading off the old colours: a segment of colour p whose longest
phrase has n words tells that these n words ended at p too, and if p is no
further back than n, the phrase is repeated on the spot (a square). The segments
are the preferred paths of a link-cut tree, so a way has few of them on average.
Squares of the same start and period, one place after the other, make up a run.

Most texts repeat nothing. What cannot lie in a run is left out beforehand: in a
run of period q every word but the first q stood at most q places earlier.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedgate.llm.batches import add_column

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


class SuffixAutomaton:
    """States of all phrases of a list of words, with the state of every prefix.

    ``length`` is the number of words of a state's longest phrase and ``link`` the
    state of its longest ending that stands at more places.
    """

    def __init__(self, words: list[int]):
        self.length, self.link, follow = [0], [-1], [{}]
        self.prefixes = []
        last = 0
        for word in words:
            state = len(self.length)
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            follow.append({})
            self.prefixes.append(state)
            while last >= 0 and word not in follow[last]:
                follow[last][word] = state
                last = self.link[last]
            if last >= 0:
                next_state = follow[last][word]
                if self.length[next_state] > self.length[last] + 1:
                    copy = len(self.length)
                    self.length.append(self.length[last] + 1)
                    self.link.append(self.link[next_state])
                    follow.append(dict(follow[next_state]))
                    self.link[next_state] = copy
                    while last >= 0 and follow[last].get(word) == next_state:
                        follow[last][word] = copy
                        last = self.link[last]
                    next_state = copy
                self.link[state] = next_state
            last = state


class LastPlaces:
    """The tree of suffix links, cut into paths of one colour: the last place where their phrases ended.

    Each path is a splay tree in order of depth. ``up`` leads to the parent in the
    splay tree, or from its root to the state above the path. The root holds the colour.
    """

    def __init__(self, link: list[int]):
        self.up = list(link)
        self.above = [-1] * len(link)
        self.below = [-1] * len(link)
        self.colour = [-1] * len(link)

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its path's splay tree."""
        up, above, below, colour = self.up, self.above, self.below, self.colour
        while (p := up[x]) >= 0 and (above[p] == x or below[p] == x):
            g = up[p]
            inner = g >= 0 and (above[g] == p or below[g] == p)
            turns = (x,)
            if inner:
                turns = (p, x) if (above[g] == p) == (above[p] == x) else (x, x)
            for y in turns:
                p = up[y]
                g = up[p]
                if above[p] == y:
                    above[p] = c = below[y]
                    below[y] = p
                else:
                    below[p] = c = above[y]
                    above[y] = p
                if c >= 0:
                    up[c] = p
                if g >= 0:
                    if above[g] == p:
                        above[g] = y
                    elif below[g] == p:
                        below[g] = y
                up[p], up[y] = y, g
                colour[y] = colour[p]

    def recolour(self, state: int, place: int) -> Iterator[tuple[int, int]]:
        """Give the way from ``state`` to the root the colour ``place``; yields (deepest state, old colour) of its segments."""
        joined, x = -1, state
        while x >= 0:
            self.splay(x)
            if self.colour[x] >= 0:
                yield x, self.colour[x]
            if (cut := self.below[x]) >= 0:
                self.colour[cut] = self.colour[x]
            self.below[x] = joined
            joined, x = x, self.up[x]
        self.colour[joined] = place


def squares(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """(start, period, end) of the longest stretch with each period that repeats itself at each place, by ``end`` (inclusive)."""
    automaton = SuffixAutomaton(words)
    places, length = LastPlaces(automaton.link), automaton.length
    for i, state in enumerate(automaton.prefixes):
        for deepest, before in places.recolour(state, i):
            if i - before <= length[deepest]:
                yield before - length[deepest] + 1, i - before, i


def stretches(words: np.ndarray, least_repeats: int) -> list[tuple[int, int]]:
    """(start, end) of disjoint stretches that hold every run of ``least_repeats`` periods or more.

    For periods from p to 2p - 1, the words of such a run beyond its first period
    are at least ``(least_repeats - 1) * p`` in a row that stood at most 2p - 1 places earlier.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    back = np.full(n, n, np.int64)
    same = words[order[1:]] == words[order[:-1]]
    back[order[1:][same]] = np.diff(order)[same]
    within, p = np.zeros(n + 1, np.int64), 1
    while least_repeats * p <= n:
        edges = np.flatnonzero(np.diff(back < 2 * p, prepend=False, append=False))
        first, end = edges[::2], edges[1::2]
        enough = end - first >= (least_repeats - 1) * p
        np.add.at(within, np.maximum(first[enough] - 2 * p + 1, 0), 1)
        np.add.at(within, end[enough], -1)
        p *= 2
    edges = np.flatnonzero(np.diff(np.cumsum(within) > 0, prepend=False))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def runs_of(words: list, least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a list of words, by start, then period."""
    number: dict = {}
    numbered = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    found = []
    for first, end in stretches(numbered, least_repeats):
        ends = {(start, period): place for start, period, place in squares(numbered[first:end].tolist())}
        found += [(first + start, place - start + 1, period) for (start, period), place in ends.items() if place - start + 1 >= max(least_words, least_repeats * period)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def find_runs(docs: DataFrame, text: str = "text", into: str = "repeats", least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """``docs`` with a struct ``into``: n_words, runs (start, length, period) and collapsed.

    Words stand between blanks (spaces, tabs and line breaks of ASCII) and are
    numbered from 0. ``runs`` are all runs of at least ``least_words`` words and
    ``least_repeats`` (2 or more) periods, by start, then period; periods are the smallest possible.
    ``collapsed`` is the text with only the first period of each run, its words joined by single
    spaces. Null, empty and blank texts have no words. Every row comes back once with its
    other columns; a column named ``into`` is replaced.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    def start() -> Callable:
        def repeats(value: str | None) -> tuple:
            words = (value or "").encode().split()
            runs = runs_of(words, least_words, least_repeats)
            if runs:
                dropped = np.zeros(len(words) + 1, np.int64)
                for first, length, period in runs:
                    dropped[first + period] += 1
                    dropped[first + length] -= 1
                kept = [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]
            return {"n_words": len(words), "runs": [{"start": a, "length": n, "period": p} for a, n, p in runs], "collapsed": b" ".join(kept if runs else words).decode()}
        return repeats

    kind = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
    return add_column(docs, text, into, kind, FOUND, start)
