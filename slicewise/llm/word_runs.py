"""Runs of repeated words: stretches in which one sequence of words stands four or more times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: A run has this many words at least, and this many times its period.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Words searched together. Texts share a search only to save time; a longer one has its own.
BATCH_WORDS = 200_000

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SuccessorTree:
    """A wavelet tree over a permutation. It finds the smallest value of at least ``x`` in a range
    of places, for many ranges at once."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros: list[np.ndarray] = []
        for bit in range(self.bits - 1, -1, -1):
            low = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(low, dtype=np.int32)]))
            values = np.concatenate([values[low], values[~low]])

    def next_values(self, first: np.ndarray, end: np.ndarray, x: np.ndarray) -> np.ndarray:
        """For each range ``first:end`` the smallest value >= x, or -1."""
        a, b, below = first, end, np.zeros(len(x), np.int64)
        for level, zeros in enumerate(self.zeros):
            one = (x >> (self.bits - 1 - level) & 1) == 1
            za, zb = zeros[a], zeros[b]
            below += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = below < end - first
        a, b, rank, value = first, end, below, np.zeros(len(x), np.int64)
        for zeros in self.zeros:
            za, zb = zeros[a], zeros[b]
            one = rank >= zb - za
            rank = np.where(one, rank - (zb - za), rank)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
            value = value * 2 + one
        return np.where(found, value, -1)


def _candidates(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where a run may stand.

    Suffixes are sorted by their first 1, 2, 4, ... words. At each such length m from 4 on, equal
    blocks of m words are neighbours in the suffix array. For blocks at multiples of m / 2, the
    next place of the same block within m words is looked up; the places there are evenly
    spaced, and their distance is the period. Every run with a period of m / 2 to m holds such a
    block and its next place.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    rank, open_places = np.empty(n, np.int64), order
    heads = np.flatnonzero(np.diff(codes[order], prepend=-1))
    sizes = np.diff(np.append(heads, n))
    rank[order] = np.repeat(heads, sizes)
    asked, size = [], 1
    group = np.repeat(sizes, sizes)
    open_places = order[group > 1]
    # Ranks are places in the suffix array, so only groups of equal suffixes are sorted again.
    while len(open_places) and size < n:
        follow = np.where(open_places + size < n, rank[np.minimum(open_places + size, n - 1)], -1)
        base = rank[open_places]
        by = np.lexsort((follow, base))
        open_places, base, follow = open_places[by], base[by], follow[by]
        new_base = np.diff(base, prepend=-1) != 0
        heads = np.flatnonzero(new_base | (np.diff(follow, prepend=-2) != 0))
        starts = np.flatnonzero(new_base)
        within = np.arange(len(base)) - np.repeat(starts, np.diff(np.append(starts, len(base))))
        sizes = np.diff(np.append(heads, len(base)))
        order[base + within] = open_places
        rank[open_places] = np.repeat((base + within)[heads], sizes)
        group = np.repeat(sizes, sizes)
        open_places, group = open_places[group > 1], group[group > 1]
        size *= 2
        if size >= 4:
            at = np.flatnonzero(open_places % (size // 2) == 0)
            asked.append((open_places[at], rank[open_places[at]], group[at],
                          np.full(len(at), size)))
    if not asked or not sum(len(part[0]) for part in asked):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place, first, count, size = (np.concatenate(part) for part in zip(*asked, strict=True))
    period = SuccessorTree(order).next_values(first, first + count, place + 1) - place
    near = (period > np.where(size > 4, size // 2, 0)) & (period <= size)
    return place[near], period[near]


def _extend(codes: np.ndarray, place: int, period: int, step: int) -> int:
    """How many words from ``place`` on (``step`` 1) or before it (-1) equal those a period later."""
    done, chunk = 0, 64
    while True:
        if step > 0:
            size = min(chunk, len(codes) - period - place - done)
            low = place + done
        else:
            size = min(chunk, place - done)
            low = place - done - size
        if size <= 0:
            return done
        same = codes[low:low + size] == codes[low + period:low + period + size]
        if not same.all():
            return done + int(np.argmin(same if step > 0 else same[::-1]))
        done, chunk = done + size, chunk * 2


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) in a sequence of numbers, by start, then period.

    A run is a stretch with one smallest period that no neighbour can join. Time and memory grow
    about in proportion to the words, also where one word fills the whole text.
    """
    places, periods = _candidates(codes)
    by = np.lexsort((places, periods))
    found, last, end = set(), 0, 0
    for place, period in zip(places[by].tolist(), periods[by].tolist(), strict=True):
        if period == last and place + period <= end:
            continue
        start = place - _extend(codes, place, period, -1)
        last, end = period, place + period + _extend(codes, place, period, 1)
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
            found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _search(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text. The texts are searched as one sequence in which no two share a word."""
    parts, base = [], 0
    starts = [0]
    for words in texts:
        known: dict[bytes, int] = {}
        codes = [known.setdefault(word, len(known)) for word in words]
        parts.append(np.array([*codes, len(known)], np.int64) + base)
        base += len(known) + 1
        starts.append(starts[-1] + len(words) + 1)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owner = np.array(starts)
    for start, length, period in find_runs(np.concatenate(parts)) if parts else ():
        text = int(np.searchsorted(owner, start, side="right")) - 1
        runs[text].append((start - starts[text], length, period))
    return runs


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without the words that a run repeats."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    keep = np.cumsum(edges[:-1]) == 0
    return b" ".join(word for word, kept in zip(words, keep.tolist(), strict=True) if kept)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of repeated words in every whole text, and the text without repetitions.

    Words are split at ASCII white space. A run is a stretch of words with smallest period q (words
    q apart are equal) of at least six words and four periods, as long as possible. Returns one row
    per input row: the id, ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed``: the first period of each run and all words outside runs, joined by one space.
    A NULL, empty or blank text has no runs and collapses to an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, waiting, held = 0, [], 0
            for row in range(batch.num_rows + 1):
                if row == batch.num_rows or held >= BATCH_WORDS or len(waiting) >= 1_000:
                    found = _search(waiting)
                    texts = [_collapse(words, runs) if runs else b" ".join(words)
                             for words, runs in zip(waiting, found, strict=True)]
                    rows = [[{"start": a, "length": b, "period": c} for a, b, c in runs]
                            for runs in found]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(low, len(waiting)), pa.array(rows, kind),
                         pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])
                    low, waiting, held = row, [], 0
                if row < batch.num_rows:
                    waiting.append((batch.column(1)[row].as_py() or b"").split())
                    held += len(waiting[-1])

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, runs {_RUNS}, collapsed string") \
        .withColumnRenamed("id", id_col)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """In place of ``runs`` and ``collapsed``: the number of runs, the run that repeats most often
    (NULL if there is none; the first of equals), and the SHA-256 of all runs and of the text."""
    def more_often(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    top = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"),
                      more_often)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(
        ",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")),
        F.lit("\n")))
    others = [name for name in collapsed.columns if name not in ("runs", "collapsed")]
    return collapsed.withColumn("top", top).select(
        *others, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
