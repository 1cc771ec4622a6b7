"""Files of token ids: texts encoded by a byte-level BPE tokenizer and packed by Huffman codes.

A folder of token files holds two Parquet tables. ``codes`` has the code length of each token id;
codes are canonical, so lengths are all a reader needs. ``blocks`` has one row per document, in
ascending order of ids over its files: ``part`` (number of the file), ``id``, ``n_tokens``,
``bits`` and ``checkpoints``, the bit offset of every 128th token as 32-bit integers. Every block
can be decoded by itself, and from any checkpoint.
"""

from __future__ import annotations

import functools
import re
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slicewise.llm.huffman import (
    canonical_codes,
    code_lengths,
    decode_blocks,
    decoding_table,
    encode_blocks,
)

#: Distinct chunks that a worker learns before those not met since the last such time are
#: forgotten; results do not depend on it.
REMEMBERED_CHUNKS = 300_000
#: Tokens in one file of blocks, about.
FILE_TOKENS = 4_000_000
_ROWS = 1_000
_SPACE_BEFORE_SPACE = re.compile(r" (?!\S)")


class _Chunks(dict):
    """Token ids (as 32-bit integers) of chunks behind a space, or of chunks without one. A chunk
    is encoded the first time it is asked for."""

    def __init__(self, encoder: BpeEncoder, before: str):
        super().__init__()
        self.encoder, self.before, self.older = encoder, before, {}

    def __missing__(self, chunk: str) -> bytes:
        found = self.older.get(chunk) or self.encoder.learn(self.before + chunk)
        self[chunk] = found
        return found

    def forget(self) -> None:
        """Keep only what has been asked for since the last time."""
        if len(self) > REMEMBERED_CHUNKS:
            self.older = dict(self)
            self.clear()


class BpeEncoder:
    """Token ids of whole texts, remembering chunks that were seen before.

    A byte-level BPE splits texts so that no token runs from another character into a space.
    Where every space has a character on one side at least, encoding chunk by chunk is therefore
    the same as encoding the whole text; other texts go to the tokenizer as a whole, and so do
    texts that spell out an added token such as ``<|endoftext|>``, which gets its own id. In the
    same way a line feed between two other characters is a token by itself.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        self.symbols = {b: 256 + i for i, b in enumerate(hidden)}
        self.space = chr(self.symbols[32])
        self.line_feed = self._library("\n")
        self.spaced, self.bare = _Chunks(self, " "), _Chunks(self, "")

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers."""
        first, *parts = text.split(" ")
        if not all(parts[:-1]) or _loose_space(text) or any(t in text for t in self.added):
            return self._library(text)
        self.spaced.forget()
        self.bare.forget()
        return (self.bare[first] if first else b"") + b"".join(map(self.spaced.__getitem__, parts))

    def learn(self, chunk: str) -> bytes:
        """Ids of a chunk, which may start with a space and holds no other."""
        word = chunk.rstrip(string.punctuation)
        if word.removeprefix(" ").isalpha():
            if len(word) == len(chunk):
                return self._token_run(word)
            known = self.spaced[word[1:]] if word[0] == " " else self.bare[word]
            return known + self.bare[chunk[len(word):]]
        if chunk and not word:
            return self._token_run(chunk)
        start, *lines = chunk.split("\n")
        if lines and start.strip() and all(lines) and len(chunk.split()) == len(lines) + 1:
            return self.line_feed.join([self.learn(start), *map(self.bare.__getitem__, lines)])
        return self._library(chunk)

    def _token_run(self, run: str) -> bytes:
        """Ids of letters or of punctuation, which the tokenizer does not split beforehand."""
        if run.isascii():
            symbols = run.replace(" ", self.space)
        else:
            symbols = run.encode().decode("latin-1").translate(self.symbols)
        return array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()

    def _library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@functools.lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str) -> BpeEncoder:
    """The encoder of a tokenizer. Later tasks of the same Python worker go on with its memory."""
    return BpeEncoder(tokenizer_json)


def _loose_space(text: str) -> bool:
    """Whether a space stands between two white-space characters, or behind one at the end."""
    return any(match.start() and text[match.start() - 1].isspace()
               for match in _SPACE_BEFORE_SPACE.finditer(text))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write a folder of token files.

    A NULL text counts as empty and holds the end id alone. Rows that repeat an id are written
    one after the other; NULL ids come first. ``folder`` must not exist; beside the tables it
    keeps ``ids``, the token ids before packing.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(tokenizer.value)
        end = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                part = batch.slice(low, _ROWS)
                found = [np.frombuffer(encoder.encode(t.as_py() or "") + end, np.uint32)
                         for t in part.column(1)]
                small = [f.astype(np.uint16 if f.max() < 1 << 16 else np.uint32) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(f) for f in found], pa.int64()),
                     pa.array([f.tobytes() for f in small], pa.binary())],
                    ["id", "n_tokens", "ids"])

    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(tokenize, "id long, n_tokens long, ids binary") \
        .write.option("compression", "zstd").parquet(f"{folder}/ids")
    encoded = spark.read.parquet(f"{folder}/ids")

    counted = encoded.select("n_tokens", "ids").mapInArrow(_count, "token int, uses long") \
        .groupBy("token").agg(F.sum("uses").alias("uses")).toPandas()
    uses = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 1, np.int64)
    uses[counted["token"].to_numpy(np.int64)] = counted["uses"].to_numpy(np.int64)
    lengths = code_lengths(uses)
    spark.createDataFrame([(int(t), int(lengths[t])) for t in np.flatnonzero(lengths)],
                          "token int, length int").coalesce(1).write.parquet(f"{folder}/codes")

    files = int(uses.sum()) // FILE_TOKENS + 1
    cuts = encoded.approxQuantile("id", [i / files for i in range(1, files)], 0.1 / files) \
        if files > 1 else []
    book = spark.sparkContext.broadcast((lengths, canonical_codes(lengths), np.array(cuts)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, codes, cuts = book.value
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                part = batch.slice(low, _ROWS)
                counts = part.column(1).to_numpy()
                bits, marks = encode_blocks(np.concatenate(_unpack(part)), counts, lengths, codes)
                numbers = np.searchsorted(cuts, part.column(0).fill_null(-2**63).to_numpy(), "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), *part.columns[:2], pa.array(bits, pa.binary()),
                     pa.array(marks, pa.binary())],
                    ["part", "id", "n_tokens", "bits", "checkpoints"])

    encoded.mapInArrow(pack, "part int, id long, n_tokens long, bits binary, checkpoints binary") \
        .repartitionById(files, F.col("part")).sortWithinPartitions("id") \
        .write.parquet(f"{folder}/blocks")


def _unpack(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The ids of each row, which take two bytes each where all of them fit."""
    rows = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
    return [np.frombuffer(ids, np.uint16 if len(ids) == 2 * n else np.uint32) for n, ids in rows]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for low in range(0, batch.num_rows, _ROWS):
            rows = [r.astype(np.uint32) for r in
                    _unpack(pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(low, _ROWS)] + [c.slice(low, _ROWS)
                                                               for c in batch.columns],
                        ["id", "n_tokens", "ids"]))]
            uses = np.bincount(np.concatenate(rows), minlength=len(total))
            uses[:len(total)] += total
            total = uses
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])],
                                     ["token", "uses"])


def read_token_files(spark: SparkSession, folder: str, with_tokens: bool = True) -> DataFrame:
    """The documents of a folder: ``id``, ``start`` (tokens of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and, unless
    left out, ``tokens``."""
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    lengths = np.zeros(int(codes["token"].max()) + 1 if len(codes) else 1, np.uint8)
    lengths[codes["token"].to_numpy(np.int64)] = codes["length"].to_numpy(np.uint8)
    book = spark.sparkContext.broadcast(lengths)
    schema = "part int, id long, n_tokens long, ids_crc32 long" \
        + (", tokens array<int>" if with_tokens else "")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, width = decoding_table(book.value)
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                part = batch.slice(low, _ROWS)
                counts = part.column(2).to_numpy()
                ids = decode_blocks(part.column(3).to_pylist(), part.column(4).to_pylist(), counts,
                                    table, width)
                ends = np.concatenate([[0], np.cumsum(counts)])
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b])
                        for a, b in zip(ends[:-1], ends[1:], strict=True)]
                columns = [*part.columns[:3], pa.array(sums, pa.int64())]
                if with_tokens:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                            pa.array(ids)))
                yield pa.RecordBatch.from_arrays(
                    columns, [field.split()[0] for field in schema.split(", ")])

    blocks = spark.read.parquet(f"{folder}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens_of_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("tokens_of_part").over(before), F.lit(0))
                           .alias("before"))
    order = Window.partitionBy("part").orderBy("id", "n_tokens", "ids_crc32") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return blocks.mapInArrow(unpack, schema).join(totals, "part").select(
        "id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
        .alias("start"), "n_tokens", "ids_crc32", *(["tokens"] if with_tokens else []))
