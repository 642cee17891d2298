"""Finds stretches of text that repeat themselves, and collapses them.

A run is a stretch of consecutive words with a smallest period ``p`` (words
``p`` apart are equal), at least three periods and 24 words long, that no
neighbouring word extends.

Runs come out of a suffix automaton. Its suffix links form a tree on which the
way from a prefix's state to the root holds all suffixes of that prefix. Every
appended word colours this way with its own position, so each part of the way
still shows where its suffixes ended last. If they ended ``p`` words ago and
are at least ``p`` long, two equal neighbouring stretches of ``p`` words meet
here; if they are ``2 p`` long, so do three. A link-cut tree keeps equally
coloured ways together, so a word touches few of them. What is found is then
extended word by word to both sides.

Only stretches whose every eight words come back nearby enter the automaton.
No run lies outside them, and ordinary text has none. Words are told apart by
64-bit hashes of their bytes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text_blocks import SPACED_WORDS, Piece, find_words, hash_spans, pieces, windows

LEAST_PERIODS, LEAST_WORDS = 3, 24
_WINDOW = LEAST_WORDS // LEAST_PERIODS


class SuffixAutomaton:
    """States of all substrings of the appended words: ``length`` of the longest
    one of each state, ``link`` to the state of its next shorter suffixes.

    State 1 is the root. Nearly all states have a single way on, which is kept
    in two flat arrays; further ways are in ``more``.
    """

    def __init__(self):
        self.length, self.link = array("i", [0, 0]), array("i", [0, 0])
        self.word, self.target = array("i", [-1, -1]), array("i", [0, 0])
        self.more: dict[int, dict[int, int]] = {}
        self.last = 1

    def _add(self, length: int, link: int, word: int, target: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self.word.append(word)
        self.target.append(target)
        return len(self.length) - 1

    def append(self, word: int) -> int:
        """Append one word; returns the state of the whole text so far."""
        length, link, words, targets, more = self.length, self.link, self.word, self.target, self.more
        state, at = self._add(length[self.last] + 1, 1, -1, 0), self.last
        self.last = state
        while at:
            if words[at] == word:
                onward = targets[at]
            elif words[at] < 0:
                words[at], targets[at] = word, state
                at = link[at]
                continue
            else:
                ways = more.setdefault(at, {})
                onward = ways.get(word, 0)
                if not onward:
                    ways[word] = state
                    at = link[at]
                    continue
            if length[onward] == length[at] + 1:
                link[state] = onward
                return state
            copy = self._add(length[at] + 1, link[onward], words[onward], targets[onward])
            if onward in more:
                more[copy] = dict(more[onward])
            link[onward] = link[state] = copy
            while at:
                if words[at] == word and targets[at] == onward:
                    targets[at] = copy
                elif at in more and more[at].get(word) == onward:
                    more[at][word] = copy
                else:
                    break
                at = link[at]
            return state
        return state


class LastEnds:
    """A link-cut tree over the suffix links whose ways carry the position at
    which they were last walked; each is a splay tree that keeps it at its top."""

    def __init__(self, automaton: SuffixAutomaton):
        size = len(automaton.length)
        self.length, self.up = automaton.length, array("i", automaton.link)
        self.left, self.right, self.end = (array("i", bytes(4 * size)) for _ in range(3))

    def _to_top(self, x: int) -> None:
        """Splay ``x`` to the top of its way."""
        up, left, right, end = self.up, self.left, self.right, self.end
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            for y in (p, x) if inner and (left[g] == p) == (left[p] == x) else (x, x) if inner else (x,):
                # turn y over its parent
                p = up[y]
                g = up[p]
                if left[p] == y:
                    b = left[p] = right[y]
                    right[y] = p
                else:
                    b = right[p] = left[y]
                    left[y] = p
                if b:
                    up[b] = p
                up[p], up[y] = y, g
                if g and left[g] == p:
                    left[g] = y
                elif g and right[g] == p:
                    right[g] = y
                else:
                    end[y] = end[p]

    def walk(self, state: int, position: int) -> Iterator[tuple[int, int]]:
        """Recolour the way from ``state`` to the root with ``position``. Yields, for
        each part of it walked before, when that was and its longest suffix."""
        below = 0
        while state:
            self._to_top(state)
            end = self.end[state]
            if end:
                yield end, self.length[state]
            cut = self.right[state]
            if cut:
                self.end[cut] = end
            self.right[state] = below
            below, state = state, self.up[state]
        self.end[below] = position


def _equal_for(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, going by ``step`` (1 or -1); a < b."""
    n, size = 0, 64
    most = len(words) - b if step > 0 else a + 1
    while n < most:
        size = min(2 * size, most - n)
        i = a + step * n + (0 if step > 0 else 1 - size)
        j = b + step * n + (0 if step > 0 else 1 - size)
        differ = np.flatnonzero(words[i : i + size] != words[j : j + size])
        if len(differ):
            return n + int(differ[0] if step > 0 else size - 1 - differ[-1])
        n += size
    return n


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a word sequence, in order."""
    distinct, numbers = np.unique(words, return_inverse=True)
    automaton = SuffixAutomaton()
    states = array("i", (automaton.append(w) for w in numbers.tolist()))
    ends, runs, known_to = LastEnds(automaton), [], {}
    for position, state in enumerate(states, 1):
        for end, length in ends.walk(state, position):
            period = position - end
            if length < (LEAST_PERIODS - 1) * period or known_to.get(period, 0) >= position:
                continue
            start = end - _equal_for(numbers, end - 1, position - 1, -1)
            stop = position + _equal_for(numbers, end, position, 1)
            known_to[period] = stop
            if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((start, stop - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def close_repeats(words: np.ndarray, of_row: np.ndarray) -> list[tuple[int, int]]:
    """Stretches ``(start, end)`` of rows that can hold runs.

    Inside a run every eight words stand again at most a third of its length
    away. Stretches of such words are cut where this fails until they all pass.
    """
    n = len(words) - _WINDOW + 1
    if n <= 0:
        return []
    row = np.repeat(np.arange(len(of_row) - 1), np.diff(of_row))
    whole = row[:n] == row[_WINDOW - 1 :]
    keys = windows(words, _WINDOW)
    order = np.lexsort((keys, row[:n]))
    order = order[whole[order]]
    keys = keys[order]
    again = np.flatnonzero((keys[1:] == keys[:-1]) & (row[order][1:] == row[order][:-1]))
    away = np.full(n, n + 1)
    gap = order[again + 1] - order[again]
    np.minimum.at(away, order[again], gap)
    np.minimum.at(away, order[again + 1], gap)
    inside = away <= n
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        # windows of neighbouring rows never touch: the last ones of a row aren't whole
        starts, ends = edges[::2], edges[1::2]
        span = np.zeros(n, dtype=np.int64)
        span[inside] = np.repeat(ends - starts + _WINDOW - 1, ends - starts)
        passing = inside & (span >= LEAST_WORDS) & (LEAST_PERIODS * away <= span)
        if (passing == inside).all():
            return list(zip(starts.tolist(), (ends + _WINDOW - 1).tolist()))
        inside = passing


def _dropped(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words some run holds after its first period."""
    change = np.zeros(n + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) > 0


def _joined(piece: Piece, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> list[bytes]:
    """The given words of each row of a piece, joined by one space."""
    inside = np.zeros(len(piece.data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    kept = np.cumsum(inside[:-1], dtype=np.int8) > 0
    spaces = ends[:-1][rows[1:] == rows[:-1]]
    kept[spaces] = True
    data = piece.data.copy()
    data[spaces] = 0x20
    bounds = np.concatenate([[0], np.cumsum(kept)])[piece.bounds]
    text = data[kept].tobytes()
    return [text[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _collapse(parts: list[Piece]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs and collapsed text of each row of a piece, or of the pieces of one long text."""
    found = [find_words(p, SPACED_WORDS) for p in parts]
    words = np.concatenate([hash_spans(p.data, w.starts, w.ends) for p, w in zip(parts, found)])
    of_row = found[0].of_row if len(parts) == 1 else np.array([0, len(words)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(of_row) - 1)]
    for start, end in close_repeats(words, of_row):
        row = int(np.searchsorted(of_row, start, side="right")) - 1
        runs[row] += [(start - int(of_row[row]) + s, length, period) for s, length, period in find_runs(words[start:end])]
    shifted = [(int(of_row[i]) + s, length, period) for i, row in enumerate(runs) for s, length, period in row]
    keep = ~_dropped(len(words), shifted)
    texts, at = [], 0
    for p, w in zip(parts, found):
        mine = keep[at : at + len(w.starts)]
        texts.append(_joined(p, w.starts[mine], w.ends[mine], w.rows[mine]))
        at += len(w.starts)
    if len(parts) > 1:
        texts = [[b" ".join(t for (t,) in texts if t)]]
    yield from zip(runs, texts[0])


def _whole_texts(column: pa.Array) -> Iterator[list[Piece]]:
    waiting: list[Piece] = []
    for piece in pieces(column, SPACED_WORDS):
        waiting.append(piece)
        if not piece.unfinished:
            yield waiting
            waiting = []


_RUNS = "array<struct<start: long, length: long, period: long>>"


def text_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row's ``text``.

    ``runs`` are ordered by start, then period; starts are word numbers from 0.
    ``collapsed`` is the text without the words that a run holds after its
    first period, joined by single spaces. A null text reads as empty.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [r for parts in _whole_texts(batch.column("text")) for r in _collapse(parts)]
            bounds = np.cumsum([0] + [len(runs) for runs, _ in results]).astype(np.int32)
            flat = np.array([r for runs, _ in results for r in runs], dtype=np.int64).reshape(-1, 3)
            runs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"]))
            texts = pa.array([t for _, t in results], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, texts], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, runs {_RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run repeated most often
    (ties: the first, then the shortest period), and digests of all runs
    (lines ``start,length,period``) and of the collapsed text."""
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    most = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(better(best, run), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = text_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    exponent = F.floor(F.col("most.length") * 1000 / F.col("most.period")).cast("long")
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
