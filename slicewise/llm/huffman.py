"""Canonical, length-limited Huffman coding of token ids in numpy arrays."""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints. Decoding runs all stretches of a block side by side.
STRETCH = 128


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """The code length in bits of each id (0 for ids without a count), at most ``limit``.

    Package-merge: the lengths are the best ones under the limit. The limit is raised where more
    ids occur than codes of that length exist.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(leaves))
        merged = merged[order]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: shorter codes first, then smaller ids."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    if len(order):
        top = int(sizes[-1])
        steps = np.int64(1) << (top - sizes)
        codes[order] = ((np.cumsum(steps) - steps) >> (top - sizes)).astype(np.uint64)
    return codes


def encode_blocks(ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray,
                  codes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """The bits of each block and the bit offset of every ``STRETCH``-th id in it (32-bit
    integers). ``ids`` holds the ids of all blocks, ``counts`` how many each has."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    edges = np.concatenate([[0], np.cumsum(counts)])
    bits = np.diff(ends[edges])
    firsts = np.concatenate([[0], np.cumsum((bits + 7) // 8)])
    starts = ends[:-1] + np.repeat(firsts[:-1] * 8 - ends[edges[:-1]], counts)
    packed = np.zeros(int(firsts[-1]) // 4 + 2, np.uint64)
    if len(ids):
        placed = codes[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
        word = starts >> 5
        first = np.concatenate([[0], np.flatnonzero(np.diff(word)) + 1])
        packed[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
        packed[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
    data = packed.astype(">u4").tobytes()
    payloads = [data[low:high] for low, high in zip(firsts[:-1], firsts[1:], strict=True)]
    marks = [(starts[low:high:STRETCH] - 8 * first).astype("<u4").tobytes()
             for low, high, first in zip(edges[:-1], edges[1:], firsts[:-1], strict=True)]
    return payloads, marks


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For every value of the next ``width`` bits: id * 64 + length of the code that they start
    with; and that width."""
    width = max(1, int(lengths.max(initial=1)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    table = np.zeros(1 << width, np.int64)
    filled = np.repeat(order * 64 + sizes, np.int64(1) << (width - sizes))
    table[:len(filled)] = filled
    return table, width


def decode_blocks(payloads: list[bytes], marks: list[bytes], counts: np.ndarray,
                  table: np.ndarray, width: int) -> np.ndarray:
    """The ids of all blocks, one after the other. The stretches between checkpoints of all
    blocks are decoded side by side."""
    firsts = np.cumsum([0, *map(len, payloads)])
    data = b"".join(payloads)
    padding = b"\0" * (-len(data) % 4 + 4 * (3 + STRETCH * width // 32))
    words = np.frombuffer(data + padding, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    stretches = (counts + STRETCH - 1) // STRETCH
    at = np.frombuffer(b"".join(marks), "<u4").astype(np.uint64) \
        + np.repeat(firsts[:-1] * 8, stretches).astype(np.uint64)
    out = np.empty((len(at), STRETCH), np.int32)
    five, low, shift = np.uint64(5), np.uint64(31), np.uint64(64 - width)
    for step in range(STRETCH):
        entry = table[(pairs[at >> five] << (at & low)) >> shift]
        out[:, step] = entry >> 6
        at += (entry & 63).astype(np.uint64)
    left = np.full(len(at), STRETCH)
    left[np.cumsum(stretches)[counts > 0] - 1] = (counts[counts > 0] - 1) % STRETCH + 1
    return out[np.arange(STRETCH) < left[:, None]]
