"""Unigram encoding and decoding of texts with the pieces of a SentencePiece model."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKER = "▁"
_CHUNK = re.compile(r" ( *[^ ]*)")
#: Distinct chunks remembered per task before those not in use are forgotten; results do not
#: depend on it.
REMEMBERED_CHUNKS = 100_000

_Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def build_trie(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie: arrays ``base``, ``check`` and ``value``.

    From state ``s`` byte ``c`` leads to ``t = base[s] + c + 1`` if ``check[t] == s``.
    ``value[t]`` is the index of the key that ends there, or -1. Keys are distinct and not empty.
    """
    order = sorted(range(len(keys)), key=keys.__getitem__)
    size = sum(map(len, keys)) + 1024
    base, check, value = [0] * 2 * size, [-1] * 2 * size, [-1] * 2 * size
    check[0] = 0
    # States with several children look for room in the first half; the others, which are most,
    # take the next place of the second half.
    wide, single = 0, size
    waiting = [(0, 0, len(order), 0)]
    while waiting:
        state, low, high, depth = waiting.pop()
        if low < high and len(keys[order[low]]) == depth:
            value[state] = order[low]
            low += 1
        children, start = [], low
        while start < high:
            byte, end = keys[order[start]][depth], start + 1
            while end < high and keys[order[end]][depth] == byte:
                end += 1
            children.append((byte, start, end))
            start = end
        if len(children) == 1:
            offset = single - children[0][0] - 1
            single += 1
        elif children:
            offset = wide
            while any(check[offset + byte + 1] != -1 for byte, _, _ in children):
                offset += 1
            wide = offset + (1 if len(children) < 16 else len(children) // 2)
            if wide + 257 > size:
                raise ValueError("the keys need a larger trie")
        for byte, start, end in children:
            base[state] = offset
            check[offset + byte + 1] = state
            waiting.append((offset + byte + 1, start, end, depth + 1))
    return tuple(np.array(part, np.int32) for part in (base, check, value))


class PieceModel:
    """Pieces of a model with log scores, ready to encode and decode.

    Scores of a unigram model are used as they are. A model trained by merging pairs only ranks
    its pieces, so their scores follow Zipf's law: minus the logarithm of the rank.
    """

    def __init__(self, serialized: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError("the model has no pieces for single bytes")
        special = {i for i in ids
                   if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        kept = [i for i in ids if i not in special]
        names = [model.id_to_piece(i).replace(_MARKER, " ") for i in kept]
        scores = [model.get_score(i) for i in kept]
        if all(float(s).is_integer() for s in scores):
            whole = math.log(math.log(len(scores) + 1) + 0.58)
            top = max(scores)
            scores = [-math.log(1 + top - s) - whole for s in scores]
        self.ids, self.scores = np.array(kept), np.array(scores)
        self.lowest = min(scores) - 10
        self.split = not any(re.search("[^ ] ", name) for name in names)
        self.trie = build_trie([name.encode() for name in names])

    def best_pieces(self, chunks: list[bytes]) -> list[bytes]:
        """For each chunk (UTF-8, not empty) the ids of the pieces with the highest sum of scores,
        as 32-bit integers.

        This is the Viterbi search, run over all chunks side by side: every character start walks
        the trie at once, then the best sums advance one byte at a time. A character without a
        piece becomes its bytes, at a score below all pieces. Of equal sums the path whose last
        piece is longest wins.
        """
        base, check, value = self.trie
        text = np.frombuffer(b"".join(chunks), np.uint8).astype(np.int32)
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        chunk_of = np.repeat(np.arange(len(chunks)), sizes)
        ends = np.cumsum(sizes)
        begins = ends - sizes
        # A chunk of n bytes has n + 1 places between which pieces lead.
        heads = (text & 0xC0) != 0x80
        covered = np.zeros(len(text), bool)
        width = 1 + (text >= 0xC0) + (text >= 0xE0) + (text >= 0xF0)
        start = np.flatnonzero(heads)
        state, length, steps = np.zeros(len(start), np.int64), 0, []
        while len(start):
            step = base[state] + text[start + length] + 1
            fits = check[step] == state
            start, state, length = start[fits], step[fits], length + 1
            key = value[state]
            ended = key >= 0
            covered[start[ended & (width[start] == length)]] = True
            steps.append((start[ended], np.full(int(ended.sum()), length), key[ended]))
            more = start + length < ends[chunk_of[start]]
            start, state = start[more], state[more]
        lost = ~covered[np.maximum.accumulate(np.where(heads, np.arange(len(text)), 0))]
        place = np.flatnonzero(lost)
        frm = np.concatenate([*(s[0] for s in steps), place])
        size = np.concatenate([*(s[1] for s in steps), np.ones(len(place), np.int64)])
        keys = np.concatenate([s[2] for s in steps])
        piece = np.concatenate([self.ids[keys], self.byte_ids[text[place]]])
        score = np.concatenate([self.scores[keys], np.where(heads[place], self.lowest, 0.0)])

        turn = frm - begins[chunk_of[frm]]
        order = np.argsort(turn, kind="stable")
        frm, size, piece, score = frm[order], size[order], piece[order], score[order]
        frm += chunk_of[frm]
        to = frm + size
        best = np.full(len(text) + len(chunks), -np.inf)
        best[begins + np.arange(len(chunks))] = 0.0
        came = np.zeros(len(best), np.int64)
        cuts = np.concatenate([[0], np.cumsum(np.bincount(turn))])
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            sums = best[frm[low:high]] + score[low:high]
            better = np.flatnonzero(sums > best[to[low:high]])
            best[to[low + better]] = sums[better]
            came[to[low + better]] = low + better

        at, who, found = ends + np.arange(len(chunks)), np.arange(len(chunks)), []
        first = begins + np.arange(len(chunks))
        while len(who):
            link = came[at]
            found.append((who, piece[link]))
            at = frm[link]
            open_ = at > first[who]
            at, who = at[open_], who[open_]
        owner = np.concatenate([f[0] for f in reversed(found)])
        ids = np.concatenate([f[1] for f in reversed(found)])
        order = np.argsort(owner, kind="stable")
        data = ids[order].astype(np.int32).tobytes()
        cuts = (4 * np.cumsum(np.bincount(owner))).tolist()
        return [data[low:high] for low, high in zip([0, *cuts[:-1]], cuts, strict=True)]


def piece_bytes(serialized: bytes) -> list[bytes]:
    """The bytes that each piece id of a model stands for; nothing for control pieces."""
    model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    return [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else b""
            if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace(_MARKER, " ").encode()
            for i in range(model.get_piece_size())]


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the chunks it has seen."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit integers, behind the leading space that SentencePiece adds.

        No piece runs from another character into a space, so texts are cut there without
        changing the best path. A chunk is remembered without its first space.
        """
        parts = [self._cut(text) if text else [] for text in texts]
        used = set().union(*parts)
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {chunk: self.known[chunk] for chunk in used.intersection(self.known)}
        new = list(used.difference(self.known))
        for low in range(0, len(new), 5_000):
            some = new[low:low + 5_000]
            found = self.model.best_pieces([b" " + chunk.encode() for chunk in some])
            self.known.update(zip(some, found, strict=True))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in parts]

    def _cut(self, text: str) -> list[str]:
        if not self.model.split:
            return [text]
        return _CHUNK.findall(" " + text) if "  " in text or text[0] == " " else text.split(" ")


def _encoder(docs: DataFrame, model_path: str) -> _Run:
    """Turns batches of ids and texts into ids and pieces.

    The model is prepared once and sent to the tasks. Each task forgets its chunks when it ends:
    Spark keeps Python workers for later jobs, which need the memory themselves.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(PieceModel(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(model.value)
        for batch in batches:
            for part in _slices(batch):
                found = encoder.encode(part.column(1).to_pylist())
                ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "pieces"])

    return run


def _decoder(encoded: DataFrame, model_path: str, keep_pieces: bool) -> _Run:
    """Turns batches of ids and pieces into ids and texts, on request with the pieces."""
    with open(model_path, "rb") as file:
        pieces = encoded.sparkSession.sparkContext.broadcast(piece_bytes(file.read()))
    names = ["id"] + ["pieces"] * keep_pieces + ["text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = pieces.value.__getitem__
        for batch in batches:
            for part in _slices(batch):
                texts = [b"".join(map(name, ids.values.to_numpy().tolist() if ids.is_valid else []))
                         [1:].decode("utf-8", "replace") for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:1 + keep_pieces], pa.array(texts, pa.string())], names)

    return run


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """The id and ``pieces``, the ids of the best segmentation of each whole text, per input row.

    A NULL or empty text has no pieces. White space, unknown characters and a literal marker
    character survive: they are kept as bytes, so ``decode`` gives back every text exactly.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_encoder(docs, model_path), "id long, pieces array<int>") \
        .withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id",
           pieces_col: str = "pieces", keep_pieces: bool = False) -> DataFrame:
    """The id, ``text`` and on request the ``pieces`` of rows that ``encode`` made. NULL or empty
    pieces give an empty text; bytes that form no character become U+FFFD."""
    schema = "id long, " + "pieces array<int>, " * keep_pieces + "text string"
    return encoded.select(F.col(id_col).cast("long").alias("id"), F.col(pieces_col).alias("pieces")) \
        .mapInArrow(_decoder(encoded, model_path, keep_pieces), schema).withColumnRenamed("id", id_col)


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The id, ``pieces`` and the ``text`` decoded from them: ``encode`` and ``decode`` in one pass.
    Each task then needs one Python worker instead of two, which halves the memory for models."""
    encoding, decoding = _encoder(docs, model_path), _decoder(docs, model_path, keep_pieces=True)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(lambda batches: decoding(encoding(batches)),
                    "id long, pieces array<int>, text string").withColumnRenamed("id", id_col)


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few rows, so that results never pile up."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
