"""Near-duplicate groups by the exact Jaccard similarity of word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm.components import connected_components
from slicewise.llm.words import WordHashes, shingle_set, split_words
from slicewise.session import work_dir

#: Buckets of the table of shingle frequencies. It fixes the size of what is broadcast (2 MB).
FREQUENCY_BUCKETS = 1 << 18
#: 64-bit words of the parity sketch that bounds the difference of two sets from below.
SKETCH_WORDS = 8

#: Bits of the map of wanted documents (4 MB), and bits in one of Spark's bitmaps.
WANTED_BITS, _BITMAP_BITS = 1 << 25, 1 << 15

_SETS = "id long, n_shingles long, set_key binary, prefix array<long>, sketch array<long>, " \
        "commonness double"


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to. Words are lower-cased over A-Z and split at ASCII white space. A document
    of fewer words is one shingle; without words (or NULL) it has none and is linked with
    nothing. Rows that repeat an id are judged one by one.

    How it works: equal sets are merged first. Each remaining set lists its shingles from rare
    to frequent, and two sets above the threshold must share one among the first few, so sets
    are joined on this prefix only. Length and position filters, and a sketch that bounds how
    much the rest of two sets differs, drop most pairs inside the join. To keep large groups of
    copies from forming all pairs, each prefix shingle first links its sets to the most typical
    one of them; afterwards only pairs not yet connected are formed. Every pair that remains is
    verified once on the whole sets.
    """
    spark = docs.sparkSession
    work_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    order = spark.sparkContext.broadcast(_frequencies(texts, shingle_words))
    sets = texts.mapInArrow(_describe(shingle_words, percent, order), _SETS).checkpoint()
    keys = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id"))
    same = sets.select("id", "n_shingles", "set_key").join(keys, "set_key", "left")
    firsts = sets.join(keys.select(F.col("first_id").alias("id"), "set_key"), ["id", "set_key"]) \
        .dropDuplicates(["id", "set_key"])
    links = _links(texts, firsts, shingle_words, percent)
    groups = connected_components(links)
    return same.join(groups.select(F.col("id").alias("first_id"), "component"), "first_id", "left") \
        .select(F.col("id").alias(id_col), "n_shingles",
                F.coalesce("component", "first_id", "id").alias("component_id"))


def _frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many documents hold shingles of each hash bucket, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, waiting, held = WordHashes(), np.zeros(FREQUENCY_BUCKETS, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(shingle_set(split_words(text.as_py()), shingle_words, hashes))
                held += len(waiting[-1])
                if held > 500_000:
                    counts += np.bincount(_bucket(np.concatenate(waiting)),
                                          minlength=FREQUENCY_BUCKETS)
                    waiting, held = [], 0
        if waiting:
            counts += np.bincount(_bucket(np.concatenate(waiting)), minlength=FREQUENCY_BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])],
                                         ["bucket", "documents"])

    rows = texts.select("text").mapInArrow(count, "bucket long, documents long") \
        .groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas()
    table = np.zeros(FREQUENCY_BUCKETS, np.int64)
    table[rows["bucket"].to_numpy(np.int64)] = rows["documents"].to_numpy(np.int64)
    return table


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)


def _describe(shingle_words: int, percent: int, order):
    """Per document: size and key of its set, prefix, sketch and how common its shingles are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = WordHashes(), order.value
        for batch in batches:
            sizes, keys, prefixes, sketches, common = [], [], [], [], []
            for text in batch.column(1):
                found = shingle_set(split_words(text.as_py()), shingle_words, hashes)
                n = len(found)
                seen = table[_bucket(found)]
                keep = n - -(-percent * n // 100) + 1 if n else 0
                first = found[np.lexsort((found, seen))[:keep]]
                bits = np.bincount((found >> np.uint64(40)).astype(np.int64) % (64 * SKETCH_WORDS),
                                   minlength=64 * SKETCH_WORDS) % 2
                sizes.append(n)
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                prefixes.append(first.view(np.int64))
                sketches.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                common.append(float(np.log1p(seen).mean()) if n else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(common, pa.float64())],
                ["id", "n_shingles", "set_key", "prefix", "sketch", "commonness"])
    return run


def _may_link(percent: int):
    """Length, position and sketch filters for two rows x and y that share a prefix shingle."""
    total = F.col("x.n") + F.col("y.n")
    need = F.expr(f"{percent} * (x.n + y.n)") / F.lit(100 + percent)
    apart = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i]))
                 for i in range(SKETCH_WORDS)), F.lit(0))
    return ((F.lit(100) * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & (F.least(F.expr("x.n - x.pos"), F.expr("y.n - y.pos")) >= need - 1e-6)
            & (apart <= total - 2 * need + 1e-6))


def _links(texts: DataFrame, firsts: DataFrame, shingle_words: int,
           percent: int) -> DataFrame:
    """Verified links that connect all sets which the threshold connects."""
    entries = firsts.select("id", F.col("n_shingles").cast("int").alias("n"),
                            F.posexplode("prefix").alias("pos", "token"))
    repeated = entries.groupBy("token").agg(F.count("*").alias("members")).where("members > 1")
    shared = entries.join(repeated.select("token"), "token").checkpoint()
    sketches = firsts.select("id", "sketch")
    typical = shared.join(firsts.select("id", "commonness"), "id").groupBy("token").agg(
        F.max(F.struct("commonness", "id", "n", "pos")).alias("top"))

    # Each set against the most typical set of every prefix shingle it has.
    stars = shared.join(typical, "token").where("id <> top.id").select(
        F.struct("id", "n", "pos").alias("x"), F.struct("top.id", "top.n", "top.pos").alias("y"))
    stars = stars.join(sketches.select(F.col("id").alias("xid"), F.col("sketch").alias("sx")),
                       F.col("x.id") == F.col("xid")) \
        .join(sketches.select(F.col("id").alias("yid"), F.col("sketch").alias("sy")),
              F.col("y.id") == F.col("yid")) \
        .select(F.col("x").withField("sketch", F.col("sx")).alias("x"),
                F.col("y").withField("sketch", F.col("sy")).alias("y")) \
        .where(_may_link(percent)).select(F.least("x.id", "y.id").alias("a"),
                                          F.greatest("x.id", "y.id").alias("b")).distinct()
    tested = stars.checkpoint()
    linked = _verified(texts, tested, shingle_words, percent).checkpoint()

    # What is not connected yet, pair by pair.
    groups = connected_components(linked)
    rest = shared.select("token", "id", "n", "pos").join(groups, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    open_tokens = rest.groupBy("token").agg(F.min("component").alias("low"),
                                            F.max("component").alias("high")) \
        .where("low < high").select("token")
    rest = rest.join(open_tokens, "token").join(sketches, "id").checkpoint()
    pairs = rest.alias("x").join(
        rest.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.component") != F.col("y.component")) & _may_link(percent)) \
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct() \
        .join(tested, ["a", "b"], "left_anti").checkpoint()
    return linked.union(_verified(texts, pairs, shingle_words, percent))


def _verified(texts: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold.

    A bitmap of fixed size tells tasks which texts are in a pair, so that only their sets travel;
    ids that share a bit with one of them drop out in the join.
    """
    spark = texts.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    slot = F.pmod(F.xxhash64("id"), F.lit(WANTED_BITS))
    marks = np.zeros((WANTED_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for row in wanted.groupBy((slot / _BITMAP_BITS).cast("int").alias("number")).agg(
            F.bitmap_construct_agg(slot % _BITMAP_BITS).alias("bits")).toLocalIterator():
        marks[row["number"]] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(marks.reshape(-1))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            slots = batch.column(2).to_numpy()
            rows = np.flatnonzero(shared.value[slots // 8] >> (slots % 8).astype(np.uint8) & 1)
            for low in range(0, len(rows), 500):
                part = batch.select([0, 1]).take(pa.array(rows[low:low + 500]))
                found = [shingle_set(split_words(t.as_py()), shingle_words, hashes).view(np.int64)
                         for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    sets = texts.where("id is not null").select("id", "text", slot.alias("slot")) \
        .mapInArrow(whole, "id long, shingles array<long>")
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b") \
        .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)) \
        .select("a", "b").distinct()
