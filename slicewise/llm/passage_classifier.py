"""A text quality classifier that weighs the passages of a document by learned attention."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm.words import REMEMBERED_WORDS

#: Words in a passage.
PASSAGE_WORDS = 64
#: Kinds of bytes: capital letters, digits, marks and punctuation; all others count as letters.
_KINDS = (bytes(range(65, 91)), bytes(range(48, 58)), b"#*$%&|<>{}[]\\^~_=+@/", b".,;:!?'\"()-")
_KIND_OF = np.array([next((k for k, some in enumerate(_KINDS) if b in some), 4)
                     for b in range(256)])
_WORD_FEATURES = 9
_FEATURES = _WORD_FEATURES + 3


class PassageEncoder:
    """Turns texts into one row of numbers per passage: the mean form of its words (length, case,
    digits, marks, punctuation), how often words repeat the one or two before, and its length."""

    def __init__(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.table = np.zeros((REMEMBERED_WORDS + 1, _WORD_FEATURES), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        """Give each new word its row of features."""
        first = len(self.rows)
        self.rows.update(zip(words, range(first, first + len(words)), strict=True))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        kinds = _KIND_OF[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        counts = np.bincount(owner * 5 + kinds, minlength=5 * len(words)).reshape(-1, 5)
        upper, digits, marks, points, letters = counts.T
        self.table[first:first + len(words)] = np.column_stack([
            np.minimum(sizes, 40) / 10, upper / sizes, digits / sizes, marks / sizes,
            points / sizes, marks == sizes, (upper > 1) & (letters + digits == 0), sizes > 25,
            (marks > 0) & (marks < sizes)])

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The passages of each text, one row each. A text without words is one row of zeros."""
        split = [(text or b"").split() for text in texts]
        new = set().union(*split).difference(self.rows)
        if len(self.rows) + len(new) > REMEMBERED_WORDS:
            self.rows.clear()
            new = set().union(*split)
            if len(new) > len(self.table):
                self.table = np.zeros((len(new), _WORD_FEATURES), np.float32)
        if new:
            self._learn(list(new))
        return [self._passages(words) for words in split]

    def _passages(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros((1, _FEATURES), np.float32)
        codes = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        cuts = np.arange(0, len(words), PASSAGE_WORDS)
        sizes = np.diff(np.append(cuts, len(words))).astype(np.float32)
        again = np.zeros((len(words), 2), np.float32)
        again[1:, 0] = codes[1:] == codes[:-1]
        again[2:, 1] = codes[2:] == codes[:-2]
        sums = np.hstack([np.add.reduceat(self.table[codes], cuts), np.add.reduceat(again, cuts)])
        return np.hstack([sums / sizes[:, None], np.log1p(sizes)[:, None] / 4]).astype(np.float32)


class AttentionModel:
    """Gated attention over encoded passages.

    A passage x becomes h = tanh(x W + b); its weight is the softmax, within the document, of
    (tanh(h V) * sigmoid(h U)) w; the document's score is the sigmoid of the weighted mean of h
    times c. Everything is learned from labels of whole documents.
    """

    def __init__(self, features: int = _FEATURES, hidden: int = 16, gate: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.p = {"W": draw.normal(0, .3, (features, hidden)), "b": np.zeros(hidden),
                  "V": draw.normal(0, .3, (hidden, gate)), "U": draw.normal(0, .3, (hidden, gate)),
                  "w": draw.normal(0, .3, gate), "c": draw.normal(0, .3, hidden), "d": np.zeros(1)}

    def _forward(self, x: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> dict:
        p = self.p
        h = np.tanh(x @ p["W"] + p["b"])
        t, s = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = (t * s) @ p["w"]
        a = np.exp(e - np.maximum.reduceat(e, starts)[owner])
        a /= np.add.reduceat(a, starts)[owner]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "s": s, "a": a, "z": z,
                "y": 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each document, given its encoded passages."""
        sizes = np.array([len(bag) for bag in bags])
        starts = np.cumsum(sizes) - sizes
        x = (np.concatenate(bags) - self.mean) / self.scale
        return self._forward(x, starts, np.repeat(np.arange(len(bags)), sizes))["y"]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 300) -> AttentionModel:
        """Learn from labels 0 and 1 by full-batch gradient descent (Adam) on the log loss."""
        if not len(bags):
            return self
        sizes = np.array([len(bag) for bag in bags])
        starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
        x = np.concatenate(bags).astype(np.float64)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.05
        x = (x - self.mean) / self.scale
        p = self.p
        first = {k: np.zeros_like(v) for k, v in p.items()}
        second = {k: np.zeros_like(v) for k, v in p.items()}
        for step in range(1, steps + 1):
            f = self._forward(x, starts, owner)
            h, t, s, a = f["h"], f["t"], f["s"], f["a"]
            error = (f["y"] - labels) / len(bags)
            dz = error[:, None] * p["c"]
            da = (h * dz[owner]).sum(axis=1)
            de = a * (da - np.add.reduceat(a * da, starts)[owner])
            dt, ds = de[:, None] * p["w"] * s * (1 - t * t), de[:, None] * p["w"] * t * s * (1 - s)
            dh = (a[:, None] * dz[owner] + dt @ p["V"].T + ds @ p["U"].T) * (1 - h * h)
            slopes = {"W": x.T @ dh, "b": dh.sum(axis=0), "V": h.T @ dt, "U": h.T @ ds,
                      "w": (t * s).T @ de, "c": f["z"].T @ error, "d": error.sum(keepdims=True)}
            for k, g in slopes.items():
                g = g + 1e-5 * p[k]
                first[k] = .9 * first[k] + .1 * g
                second[k] = .999 * second[k] + .001 * g * g
                p[k] -= .03 * first[k] / (1 - .9 ** step) / (
                    np.sqrt(second[k] / (1 - .999 ** step)) + 1e-8)
        return self


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "quality",
                        max_labels: int = 8_000) -> AttentionModel:
    """Learn from at most ``max_labels`` labelled documents, chosen by the hash of their ids.

    Only the encoded passages of these come to the driver. Labels other than 0 and 1, and labels
    of unknown documents, are left out. Without any label the model scores about a half.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")) \
        .orderBy(F.xxhash64("id"), "id", "label").limit(max_labels)
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PassageEncoder()
        for batch in batches:
            rows = [passages.tobytes() for low in range(0, batch.num_rows, 500)
                    for passages in encoder.encode(batch.column(1).slice(low, 500).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.select([0, 2]).columns,
                                              pa.array(rows, pa.binary())],
                                             ["id", "label", "passages"])

    found = texts.join(F.broadcast(chosen), "id").select("id", "text", "label") \
        .mapInArrow(run, "id long, label int, passages binary").toPandas() \
        .sort_values(["id", "label", "passages"])
    bags = [np.frombuffer(row, np.float32).reshape(-1, _FEATURES) for row in found["passages"]]
    return AttentionModel().fit(bags, found["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher: label 1 likelier) of each whole text. A NULL or empty
    text is one passage without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PassageEncoder()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                scores = shared.value.score(encoder.encode(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)],
                                                 ["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary")) \
        .mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)
