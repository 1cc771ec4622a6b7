"""Whitening of embeddings: uncorrelated components of variance 1, from exact covariances."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.session import work_dir

#: Entries are counted in steps of 1/64, from an origin that keeps them positive.
STEPS, ORIGIN = 64, 1_000_000
#: Entries beyond this many steps are cut to it, so that all sums stay exact.
MAX_STEPS = 1 << 40
#: Rows whose bits are packed and multiplied together.
BLOCK_ROWS = 1 << 15
#: Share of the largest variance below which a component counts as constant.
_NO_VARIANCE = 1e-12

_EXACT = pa.decimal128(38, 0)


class Whitening(NamedTuple):
    """What whitening needs to know: the number ``n`` of vectors it was fitted on, their ``sums``
    per dimension, the unit vectors of the components (columns), variances and their total."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def _vectors(column: pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def quantize(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, the vector in whole steps, of every row with a usable vector.

    Rows whose vector is NULL, empty, or holds NULL, NaN or infinite entries are left out, and so
    are those of another length than most rows (the longest of equally frequent lengths).
    """
    steps = F.transform(vector_col, lambda entry: (F.floor(F.greatest(F.least(
        entry.cast("double") * STEPS, F.lit(float(MAX_STEPS))), F.lit(-float(MAX_STEPS)))) + ORIGIN)
        .cast("long"))
    unusable = F.exists(vector_col, lambda entry: entry.isNull() | F.isnan(entry)
                        | (F.abs(entry) == float("inf")))
    usable = table.where((F.size(vector_col) > 0) & ~unusable)
    length = usable.groupBy(F.size(vector_col).alias("size")).agg(F.count("*").alias("rows")) \
        .orderBy(F.desc("rows"), F.desc("size")).first()
    return usable.where(F.size(vector_col) == (length["size"] if length else 0)) \
        .select(F.col(id_col).alias("id"), steps.alias("x"))


def bit_sliced_products(rows: np.ndarray) -> np.ndarray:
    """The sums of products of all pairs of columns, for whole numbers >= 0.

    Every bit of a column becomes a plane of one bit per row, 64 rows to a word. Two planes have
    as many rows in common as their words have bits set in both, and the place values of the two
    bits weigh that count.
    """
    bits = [int(top).bit_length() for top in rows.max(axis=0)]
    owner = np.repeat(np.arange(rows.shape[1]), bits)
    place = np.concatenate([np.arange(count) for count in bits]).astype(np.int64)
    padded = np.zeros((len(owner), -(-len(rows) // 64) * 8), np.uint8)
    for plane, (column, bit) in enumerate(zip(owner, place, strict=True)):
        packed = np.packbits((rows[:, column] >> bit & 1).astype(np.uint8))
        padded[plane, :len(packed)] = packed
    words = padded.view(np.uint64)
    # Sums of larger numbers than a long can hold are added up as Python integers.
    small = 2 * max(bits, default=0) + len(rows).bit_length() < 63
    out = np.zeros((rows.shape[1],) * 2, np.int64 if small else object)
    for plane, column in enumerate(owner):
        common = np.bitwise_count(words[plane] & words[plane:]).sum(axis=1, dtype=np.int64)
        counts = common if small else common.astype(object)
        weights = place[plane:] if small else place[plane:].astype(object)
        values = counts << (weights + int(place[plane]))
        values[1:] *= np.where(owner[plane + 1:] == column, 2, 1)
        np.add.at(out[column], owner[plane:], values)
    upper = np.triu(out, 1)
    return out + upper.T


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, sums and products of a task's vectors, counted from ``ORIGIN``: one row for each
    pair of dimensions. Dimension -1 stands for the constant 1."""
    def add(block: np.ndarray) -> None:
        nonlocal total
        low = block.min(axis=0)
        shifted = block - low
        exact = [value.astype(object) for value in
                 (bit_sliced_products(shifted), shifted.sum(axis=0), low - ORIGIN)]
        products, sums, shift = exact
        full = np.empty((len(low) + 1,) * 2, object)
        full[0, 0] = len(block)
        full[0, 1:] = full[1:, 0] = sums + len(block) * shift
        full[1:, 1:] = products + np.outer(shift, sums) + np.outer(sums, shift) \
            + len(block) * np.outer(shift, shift)
        total = full if total is None else total + full

    total, waiting, held = None, [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(_vectors(batch.column(0)))
            held += batch.num_rows
        if held >= BLOCK_ROWS:
            add(np.concatenate(waiting))
            waiting, held = [], 0
    if waiting:
        add(np.concatenate(waiting))
    if total is not None:
        a, b = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(a - 1), pa.array(b - 1), pa.array(total[a, b].tolist(), _EXACT)],
            ["a", "b", "value"])


def fit_whitening(distinct: DataFrame, components: int = 16) -> Whitening:
    """Learn the components from the column ``x`` of a table that holds each vector once.

    Only sums per pair of dimensions come to the driver. Components without variance are left
    out, so there are fewer than asked for where the vectors span fewer dimensions.
    """
    rows = distinct.select("x").mapInArrow(_moments, "a long, b long, value decimal(38,0)") \
        .groupBy("a", "b").agg(F.sum("value").alias("value")).collect()
    if not rows:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    size = max(row["b"] for row in rows) + 1
    moments = np.zeros((size + 1,) * 2, object)
    for row in rows:
        moments[row["a"] + 1, row["b"] + 1] = moments[row["b"] + 1, row["a"] + 1] = int(row["value"])
    n, sums = moments[0, 0], moments[0, 1:]
    # Centred as whole numbers; only the last division rounds.
    centred = n * moments[1:, 1:] - np.outer(sums, sums)
    covariance = np.array([[value / (n * n) for value in line] for line in centred], np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    top = np.argsort(-variances, kind="stable")[:components]
    top = top[variances[top] > max(variances.max(), 0) * _NO_VARIANCE]
    return Whitening(n, [int(value) + n * ORIGIN for value in sums], vectors[:, top],
                     variances[top], float(np.trace(covariance)))


def _whitener(model: Whitening):
    """A function from vectors in steps to their exact deviations from the mean, times n, and to
    the whitened vectors."""
    n, sums = model.n, np.array(model.sums, object)
    scale = model.components / np.sqrt(model.variances)

    def apply(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        reach = max(int(x.max()), -int(x.min()), 1) + max(abs(total) for total in model.sums) // n + 1
        apart = n * x - sums.astype(np.int64) if reach * n < 2**62 else n * x.astype(object) - sums
        return apart, (apart / n).astype(np.float64) @ scale
    return apply


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    shared = distinct.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whiten, size = _whitener(shared.value), len(shared.value.variances)
        sums = np.zeros((size + 1,) * 2)
        for batch in batches:
            if batch.num_rows:
                white = whiten(_vectors(batch.column(0)))[1]
                white = np.column_stack([np.ones(len(white)), white])
                sums += white.T @ white
        a, b = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(sums.ravel())],
                                         ["a", "b", "value"])

    sums = np.zeros((len(model.variances) + 1,) * 2)
    for row in distinct.select("x").mapInArrow(run, "a long, b long, value double") \
            .groupBy("a", "b").agg(F.sum("value").alias("value")).collect():
        sums[row["a"], row["b"]] = row["value"]
    means = sums[0, 1:] / model.n
    return float(np.abs(sums[1:, 1:] / model.n - np.outer(means, means) - np.eye(len(means))).max())


def whiten_embeddings(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      components: int = 16) -> DataFrame:
    """Project embeddings on their main components, scaled to variance 1.

    Components are learned from each distinct vector once, so copies do not weigh. Returns one row
    per usable input row and component (numbered from 1 by falling variance): the id,
    ``component``, ``n`` (distinct vectors), ``deviation`` (squared distance from the mean in
    steps of 1/64, times n squared, exact), ``whitened``, ``explained`` (share of the variance)
    and ``identity_error`` (how far the whitened covariance is from the identity).

    See :func:`quantize` for rows without a usable vector, which have no result. Rows that repeat
    an id have a result each. With a single distinct vector there is no component and no row.
    """
    spark = table.sparkSession
    vectors = quantize(table, id_col, vector_col)
    folder = f"{work_dir(spark)}/vectors-{uuid.uuid4().hex}"
    vectors.select("x").distinct().write.parquet(folder)
    distinct = spark.read.schema("x array<long>").parquet(folder)
    model = fit_whitening(distinct, components)
    kind = vectors.schema["id"].dataType.simpleString()
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if not len(model.variances):
        return spark.createDataFrame([], f"id {kind}, component int, n long, deviation decimal(38,0), "
                                         "whitened double, explained double, identity_error double") \
            .toDF(*names)
    error = _identity_error(distinct, model)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whiten = _whitener(shared.value)
        for batch in batches:
            if batch.num_rows:
                apart, white = whiten(_vectors(batch.column(1)))
                if apart.dtype == object or len(apart[0]) * float(np.abs(apart).max()) ** 2 >= 2**62:
                    deviation = pa.array([sum(v * v for v in row) for row in apart.tolist()], _EXACT)
                else:
                    deviation = pa.array((apart * apart).sum(axis=1)).cast(_EXACT)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), deviation, pa.array(list(white), pa.list_(pa.float64()))],
                    ["id", "deviation", "white"])

    explained = F.array(*(F.lit(float(value / model.total)) for value in model.variances))
    return vectors.mapInArrow(run, f"id {kind}, deviation decimal(38,0), white array<double>") \
        .select("id", "deviation", F.posexplode("white").alias("at", "whitened")) \
        .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"),
                F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
