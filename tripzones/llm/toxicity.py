"""Toxicity scores from a sparse linear model over hashed words.

Logistic regression learned by FTRL-proximal: every hashed feature has a learning rate of its own, and an
L1 penalty keeps the weight of all but telling features at exactly zero. What is left is small enough to
send to every task. Features are the distinct words of a text, its pairs of neighbouring words, and its
pairs of words with one word between them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.llm.storage import stored
from tripzones.llm.textbytes import ALPHANUMERIC, LOWER, mix, running_hash, span_hash, text_chunks, word_spans

#: Learning rate, its smoothing, and the penalties of FTRL-proximal.
_ALPHA, _BETA, _L1, _L2 = 1.0, 1.0, 4.0, 0.1
#: A feature of fewer toxic texts says more about these texts than about toxicity.
_LEAST_TEXTS = 4


@dataclass
class ToxicityModel:
    """Hashes of the features that matter, in order, their weights, and the log odds of a text that has none."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every word, pair of neighbours and pair around a word; repeats are kept."""
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC)
    words = span_hash(running_hash(data), starts, ends)
    docs = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    found = [(docs, words)]
    for gap in (1, 2):
        together = docs[:-gap] == docs[gap:]
        found.append((docs[:-gap][together], mix(words[:-gap][together] * np.uint64(2 * gap + 1) + words[gap:][together])))
    return np.concatenate([d for d, _ in found]), np.concatenate([h for _, h in found]).view(np.int64)


def _known_features(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and place in `known` (sorted hashes) of each distinct feature that is known."""
    docs, hashes = _hashes(data, offsets)
    if not len(known):
        return docs[:0], docs[:0]
    places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    held = known[places] == hashes
    pairs = np.unique(docs[held] * len(known) + places[held])
    return pairs // len(known), pairs % len(known)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """FTRL-proximal's weights for sums `z` of adjusted gradients and `n` of squared ones."""
    return np.where(np.abs(z) > _L1, (np.sign(z) * _L1 - z) / ((_BETA + np.sqrt(n)) / _ALPHA + _L2), 0)


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, most_features: int = 100_000, passes: int = 3) -> ToxicityModel | None:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic: 0 or 1) marks.

    Of each label all rows are used or, if it has more than `most_rows`, about as many at random; the scores
    allow for the rows left out. Weights are learned for features of at least four toxic texts, the `most_features`
    most frequent ones if there are more. Of rows that share a doc_id one counts. Null labels are left out. Without any
    toxic row or without any other there is nothing to tell apart, and no model.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    every = {toxic: -(-n // most_rows) for toxic, n in sizes.items()}
    chosen = labels.where(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.when(F.col("toxic") == 1, every[1]).otherwise(every[0])) == 0)
    # At most about 2 * most_rows ids: small enough to send to all tasks, so that texts stay where they are.
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch, size=1 << 22):
                rows, hashes = _hashes(data, offsets)
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                first = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])) if len(rows) else np.zeros(0, bool)
                feature, n = np.unique(hashes[first], return_counts=True)
                yield pa.record_batch({"feature": feature, "n": n})

    counts = texts.where("toxic = 1").select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= _LEAST_TEXTS).orderBy(F.desc("n"), "feature").limit(most_features)
    known = np.sort(common.select("feature").toArrow()["feature"].to_numpy())
    known_everywhere = docs.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                rows, places = _known_features(data, offsets, known_everywhere.value)
                ends = np.searchsorted(rows, np.arange(end - first + 1)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, end - first), "toxic": batch.column("toxic").slice(first, end - first),
                    "features": pa.ListArray.from_arrays(ends, places.astype(np.int32)),
                })

    rows = stored(
        texts.mapInArrow(find, "doc_id long, toxic int, features array<int>").groupBy("doc_id", "toxic").agg(F.min("features").alias("features"))
        .repartition(1).sortWithinPartitions(F.xxhash64("doc_id")).select("toxic", "features"),
        "labelled-features",
    )
    size = len(known)  # the last place is the bias
    state = np.zeros((2, size + 1))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = state.copy()
        for batch in batches:
            features = batch.column("features")
            places, values = features.offsets.to_numpy(), features.values.to_numpy()
            for toxic, first, end in zip(batch.column("toxic").to_pylist(), places[:-1], places[1:], strict=True):
                own = np.append(values[first:end], size)
                w = _weights(z[own], n[own])
                slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - toxic
                more = n[own] + slope * slope
                z[own] += slope - (np.sqrt(more) - np.sqrt(n[own])) / _ALPHA * w
                n[own] = more
        yield pa.record_batch({"place": np.arange(size + 1), "z": z, "n": n})

    for _ in range(passes):
        # One task learns from the bounded sample in a fixed order.
        found = rows.coalesce(1).mapInArrow(learn, "place long, z double, n double").toArrow()
        state = np.stack([found["z"].to_numpy(), found["n"].to_numpy()])
    weights = _weights(*state)
    useful = np.flatnonzero(weights[:-1])
    return ToxicityModel(known[useful], weights[useful], float(weights[-1]) + np.log(every[1] / every[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Replace text by score: how likely it is toxic, from 0 to 1. Other columns stay as they are.

    A null text counts as empty; texts without words all get the same score. Repeated rows are all kept,
    an empty table gives an empty table, and without a model every score is 0.
    """
    others = docs.drop("text", "score")
    if model is None:
        return others.withColumn("score", F.lit(0.0))
    names = others.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for first, end, data, offsets in text_chunks(batch):
                rows, places = _known_features(data, offsets, model.features)
                odds = model.bias + np.bincount(rows, model.weights[places], end - first)
                scores.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores))], names=[*names, "score"])

    schema = others.withColumn("score", F.lit(0.0)).schema
    return docs.select(*names, "text").mapInArrow(score, schema)
