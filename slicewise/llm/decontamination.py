"""Benchmark passages inside documents, found with few edits by the q-gram lemma."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most bytes of a q-gram; eight fit a 64-bit number, so q-grams are compared exactly.
Q = 8
#: Text bytes looked at together, and bytes of benchmark items broadcast at once.
SLICE_BYTES, ITEM_BYTES = 1 << 20, 1 << 22
#: Matches of q-grams counted at once; results do not depend on it.
MOST_MATCHES = 2_000_000
_FILTER_BITS = 22
_FOLD = bytes(0x20 if c in b"\t\n\r\v\f" else c for c in bytes(range(256)).lower())
_RESULT = "id long, item long, first long, last long, edits int"


class ItemIndex:
    """The q-grams, of ``q`` bytes each, of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]], percent: int, q: int):
        self.q = q
        self.ids = np.array([i for i, _ in items])
        self.texts = [text for _, text in items]
        self.sizes = np.array([len(t) for t in self.texts])
        self.budget = self.sizes * percent // 100
        grams = [qgrams(np.frombuffer(t, np.uint8), q) for t in self.texts]
        codes = np.concatenate(grams)
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        # Runs of one byte, such as the dashes of a blank to fill in, are kept as runs.
        start, length = _runs(codes, q, item)
        order = start[np.argsort(codes[start], kind="stable")]
        self.run_codes, self.run_item, self.run_place = codes[order], item[order], place[order]
        self.run_length = length[np.argsort(codes[start], kind="stable")]
        order = np.argsort(codes, kind="stable")
        order = order[~_one_byte(codes[order], q)]
        self.codes, self.item, self.place = codes[order], item[order], place[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[_slot(self.codes)] = True


def index_items(items: list[tuple[int, bytes]], percent: int) -> list[ItemIndex]:
    """Indexes of all items of at least ``Q`` bytes. Short items get q-grams so short that one at
    least outlives the most edits allowed."""
    groups: dict[int, list[tuple[int, bytes]]] = {}
    for item, text in items:
        if len(text) >= Q:
            q = min(Q, len(text) // (len(text) * percent // 100 + 1))
            groups.setdefault(q, []).append((item, text))
    return [ItemIndex(group, percent, q) for q, group in groups.items()]


def qgrams(text: np.ndarray, q: int) -> np.ndarray:
    """The ``q`` bytes from each position on, as one number each."""
    count = max(0, len(text) - q + 1)
    codes = np.empty(count, np.uint64)
    data = text.tobytes() + bytes(Q - q)
    for i in range(min(Q, count)):
        codes[i::Q] = np.frombuffer(data, np.uint64, (count - i + Q - 1) // Q, i)
    return codes if q == Q else codes & np.uint64((1 << 8 * q) - 1)


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def _one_byte(codes: np.ndarray, q: int) -> np.ndarray:
    """Whether a q-gram repeats a single byte."""
    ones = np.uint64(sum(1 << 8 * i for i in range(q)))
    return codes == (codes & np.uint64(255)) * ones


def _runs(codes: np.ndarray, q: int, owner: np.ndarray | None = None
          ) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of stretches of equal one-byte q-grams (of one owner)."""
    new = np.diff(codes, prepend=codes[:1] + np.uint64(1)) != 0
    if owner is not None:
        new |= np.diff(owner, prepend=-1) != 0
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(codes)))
    same = _one_byte(codes[start], q)
    return start[same], length[same]


def _parts(sizes: np.ndarray) -> list[np.ndarray]:
    """Places of ``sizes`` in parts that add up to about ``MOST_MATCHES``."""
    part = np.cumsum(sizes) // MOST_MATCHES
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(part)) + 1) if len(sizes) else []


def _matches(codes: np.ndarray, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places where ``codes`` and the sorted ``known`` are equal, in parts of bounded size."""
    low = np.searchsorted(known, codes, "left")
    hits = np.searchsorted(known, codes, "right") - low
    rows = np.flatnonzero(hits)
    for part in _parts(hits[rows]):
        some = rows[part]
        n = hits[some]
        yield np.repeat(some, n), np.repeat(low[some] - np.cumsum(n) + n, n) + np.arange(n.sum())


def candidate_regions(text: np.ndarray, index: ItemIndex) -> list[tuple[int, int, int]]:
    """Item number and diagonals (lowest and highest) of regions that may hold an item.

    An item of m bytes with at most k edits keeps m - q + 1 - k * q of its q-grams, all on
    diagonals (text position minus item position) at most k apart. Diagonals are counted in bands
    of k + 1; two neighbouring bands together hold every such region.
    """
    codes = qgrams(text, index.q)
    counted = [(np.empty(0, np.int64), np.empty(0, np.int64))]

    def count(item: np.ndarray, diagonal: np.ndarray, times: np.ndarray | None = None) -> None:
        bands, which = np.unique(
            item * (1 << 40) + (diagonal + index.sizes[item]) // (index.budget[item] + 1),
            return_inverse=True)
        counted.append((bands, np.bincount(which, times, len(bands)).astype(np.int64)))

    at = np.flatnonzero(index.maybe[_slot(codes)])
    for rows, entry in _matches(codes[at], index.codes):
        count(index.item[entry], at[rows] - index.place[entry])
    # Two runs of one byte share q-grams on every diagonal where they overlap.
    start, length = _runs(codes, index.q)
    for rows, entry in _matches(codes[start], index.run_codes):
        for some in _parts(length[rows] + index.run_length[entry]):
            row, other = rows[some], entry[some]
            here, there = length[row], index.run_length[other]
            sizes = here + there - 1
            step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            shared = np.minimum(np.minimum(step + 1, np.repeat(sizes, sizes) - step),
                                np.repeat(np.minimum(here, there), sizes))
            first = start[row] - index.run_place[other] - there + 1
            count(np.repeat(index.run_item[other], sizes), np.repeat(first, sizes) + step, shared)
    bands, which = np.unique(np.concatenate([b for b, _ in counted]), return_inverse=True)
    if not len(bands):
        return []
    shared = np.bincount(which, np.concatenate([c for _, c in counted]), len(bands)).astype(np.int64)
    following = np.zeros(len(bands), np.int64)
    adjacent = np.flatnonzero(np.diff(bands) == 1)
    following[adjacent] = shared[adjacent + 1]
    item, band = bands >> 40, bands & ((1 << 40) - 1)
    enough = index.sizes[item] - index.q + 1 - index.q * index.budget[item]
    found = np.flatnonzero(shared + following >= np.maximum(enough, 1))
    if not len(found):
        return []
    # Regions that follow each other are aligned as one.
    heads = np.flatnonzero(np.diff(bands[found], prepend=-2) != 1)
    tails = np.append(heads[1:], len(found)) - 1
    item, width = item[found[heads]], index.budget[item[found[heads]]] + 1
    lowest = band[found[heads]] * width - index.sizes[item]
    highest = (band[found[tails]] + 2) * width - 1 - index.sizes[item]
    return list(zip(item.tolist(), lowest.tolist(), highest.tolist(), strict=True))


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int
          ) -> tuple[int, int, int] | None:
    """Edits, start and end of the best alignment of the whole item with a part of the text whose
    path stays on diagonals ``low - budget`` to ``high + budget``; None above ``budget`` edits."""
    low, high = low - budget, high + budget
    width = high - low + 1
    cost = np.zeros(width, np.int64)
    start = np.arange(low, high + 1)
    steps = np.arange(width)
    padded = np.full(width + len(item), -1, np.int64)
    begin, end = max(0, low), min(len(text), high + len(item))
    if end > begin:
        padded[begin - low:end - low] = text[begin:end]
    cost[(start < 0) | (start > len(text))] = budget + 1
    for row, byte in enumerate(item):
        kept = cost + (padded[row:row + width] != byte)
        skipped = np.append(cost[1:], budget + 1) + 1
        origin = np.where(skipped < kept, np.append(start[1:], 0), start)
        best = np.minimum(kept, skipped)
        # Text bytes that the item lacks: carry the cheapest cell to the right, one edit a step.
        packed = np.minimum.accumulate((best - steps) * width + steps)
        source = packed % width
        cost = packed // width + steps
        start = origin[source]
        if cost.min() > budget:
            return None
    cell = int(cost.argmin())
    return int(cost[cell]), int(start[cell]), min(len(text), low + cell + len(item))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  percent: int = 10) -> DataFrame:
    """Every benchmark item that a document holds with edits of at most ``percent`` of its bytes.

    One row per document row and item: the id, the item's id, ``first`` and ``last`` (byte span of
    its best place in the UTF-8 text) and ``edits``. Case of A-Z and the kind of white space do
    not count as edits. Whole texts are searched. NULL or empty texts hold nothing; items that are
    NULL or blank are never reported, and items too short for one edit must occur exactly. The
    benchmark is read in blocks of ``ITEM_BYTES``, each searched for in all documents, so it may
    have any size. ``percent`` must be below 12 for the lemma to leave a bound.
    """
    spark = docs.sparkSession
    if not 0 <= percent < 12:
        raise ValueError("percent must be from 0 to 11")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary"))
    found = spark.createDataFrame([], _RESULT)
    for block in _blocks(benchmark.select(F.col(item_col).cast("long"),
                                          F.col(item_text_col).cast("binary"))):
        found = found.union(texts.mapInArrow(_search(spark, block, percent), _RESULT))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    block, size = [], 0
    for item, text in items.toLocalIterator():
        text = bytes(text or b"").translate(_FOLD).strip()
        if item is None or not text:
            continue
        block.append((item, text))
        size += len(text)
        if size >= ITEM_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(spark: SparkSession, block: list[tuple[int, bytes]], percent: int):
    items = spark.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = index_items(items.value, percent)
        shortest = [(item, text) for item, text in items.value if len(text) < Q]
        for batch in batches:
            rows, waiting, size = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                if text:
                    waiting.append((doc, text.translate(_FOLD)))
                    size += len(text)
                if size >= SLICE_BYTES:
                    rows += _search_texts(waiting, indexes, shortest)
                    waiting, size = [], 0
            if waiting:
                rows += _search_texts(waiting, indexes, shortest)
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["id", "item", "first", "last", "edits"])
    return run


def _search_texts(texts: list[tuple[int, bytes]], indexes: list[ItemIndex],
                  shortest: list[tuple[int, bytes]]) -> list[tuple]:
    """Places of items in texts that are searched as one, with a zero byte between them. The
    shortest items are looked up as they are."""
    ends = np.cumsum([len(t) + 1 for _, t in texts])
    data = np.frombuffer(b"\0".join(t for _, t in texts) + b"\0", np.uint8)
    rows = [(doc, item, at, at + len(wanted), 0) for item, wanted in shortest
            for doc, text in texts if (at := text.find(wanted)) >= 0]
    for index in indexes:
        rows += _search_index(texts, ends, data, index)
    return rows


def _search_index(texts: list[tuple[int, bytes]], ends: np.ndarray, data: np.ndarray,
                  index: ItemIndex) -> list[tuple]:
    best: dict[tuple[int, int], tuple] = {}
    for item, low, high in candidate_regions(data, index):
        size, budget = int(index.sizes[item]), int(index.budget[item])
        first, last = np.searchsorted(ends, np.clip([low, high + size], 0, len(data) - 1), "right")
        for number in range(int(first), int(last) + 1):
            begin = int(ends[number - 1]) if number else 0
            text = data[begin:int(ends[number]) - 1]
            place = align(np.frombuffer(index.texts[item], np.uint8), text, max(low - begin, -size),
                          min(high - begin, len(text)), budget)
            if place and place < best.get((number, item), (budget + 1,)):
                best[number, item] = place
    return [(texts[number][0], int(index.ids[item]), first, last, edits)
            for (number, item), (edits, first, last) in best.items()]
