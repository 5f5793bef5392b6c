"""Score documents with a logistic regression over hashed word n-grams.

The weights are learned with follow-the-regularised-leader updates, which keep
rare features at zero; a score is the sparse product of a text's n-gram counts
with them. Words are runs of letters and digits, and runs of marks, so that
unusual punctuation is a feature of its own. A word that repeats the one before
it counts as one common word, so that stuttering text is recognised whatever
its vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.byte_text import ASCII_SPACE, RangeHashes, byte_classes, ngrams, slices, tokens

_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_CLASSES = byte_classes(ASCII_SPACE, _MARKS)


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the labelled texts that are learned from, about evenly drawn by id."""

    bits: int = 18
    orders: tuple[int, ...] = (1, 2)
    max_rows: int = 12_000
    shards: int = 4
    epochs: int = 3
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01


def features(column: pa.Array, s: Settings) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts: first, end, feature numbers, and each text's bounds among them."""
    mask = np.uint64((1 << s.bits) - 1)
    for first, end, data, bounds in slices(column):
        starts, ends, of_text = tokens(data, bounds, _CLASSES)
        words = RangeHashes(data)(starts, ends)
        words[1:][words[1:] == words[:-1]] = 1
        found = [ngrams(words, of_text, n) for n in s.orders]
        of_row = np.concatenate([np.repeat(np.arange(end - first), np.diff(b)) for _, b in found])
        order = np.argsort(of_row, kind="stable")
        index = np.concatenate([h & mask for h, _ in found]).astype(np.int64)[order]
        yield first, end, index, np.searchsorted(of_row[order], np.arange(end - first + 1))


def _margin(total: np.ndarray | float, n: np.ndarray | float) -> np.ndarray | float:
    """Feature values are occurrences over the square root of the text's n-grams."""
    return total / np.sqrt(np.maximum(n, 1))


def learn(rows: list[tuple[np.ndarray, float]], s: Settings) -> np.ndarray:
    """Follow-the-regularised-leader over (feature numbers, label); the last weight is the bias."""
    size = 1 << s.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    texts = []
    for index, label in rows:
        seen, count = np.unique(index, return_counts=True)
        texts.append((np.append(seen, size), np.append(_margin(count, len(index)), 1.0), label))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - s.l1, 0)
        return -shrunk / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)

    for _ in range(s.epochs):
        for at, x, label in texts:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / s.alpha * w
            n[at] = grown
    return weights(slice(None)).astype(np.float32)


def train(labelled: DataFrame, s: Settings = Settings()) -> np.ndarray:
    """Weights from rows of ``id``, ``text`` and ``label`` (0 or 1).

    At most about ``max_rows`` rows are used, in shards that learn side by side
    and whose weights are averaged. Rows without a label are left out; without
    any row all weights are zero, so every score is one half.
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    rows = labelled.count()
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    drawn = labelled.where(place < int(1_000_000 * min(1.0, s.max_rows / max(rows, 1)))) if rows > s.max_rows else labelled

    def run(shard: pa.Table) -> pa.Table:
        texts, labels = [], shard["label"].to_pylist()
        for first, end, index, bounds in features(shard["text"], s):
            texts += [(index[bounds[k] : bounds[k + 1]].astype(np.int32), float(labels[first + k])) for k in range(end - first)]
        order = np.random.default_rng(0).permutation(len(texts))
        return pa.table({"weights": pa.array([learn([texts[k] for k in order], s).tobytes()], pa.binary())})

    # grouped, so that there are never more weights to average than shards, however Spark deals out the rows
    shard = F.pmod(F.hash(place), F.lit(s.shards)).alias("shard")
    shards = drawn.select("text", F.col("label").cast("int").alias("label"), shard).groupBy("shard")
    learned = [np.frombuffer(r.weights, np.float32) for r in shards.applyInArrow(run, "weights binary").collect()]
    return np.mean(learned, axis=0) if learned else np.zeros((1 << s.bits) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, s: Settings = Settings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, the probability of label 1, for every row.

    NULL and empty texts get the score of the bias alone; repeated rows and
    NULL ids are kept, other columns ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = sent.value
        for batch in batches:
            out = np.empty(batch.num_rows)
            for first, end, index, bounds in features(batch.column(1), s):
                sums = np.concatenate([[0.0], np.cumsum(w[index], dtype=np.float64)])
                margin = _margin(sums[bounds[1:]] - sums[bounds[:-1]], np.diff(bounds)) + w[-1]
                out[first:end] = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], names=["id", "score"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def is_held_out(id_col: str = "doc_id") -> Column:
    """One row in five, chosen by its id, is never learned from; a NULL id counts as held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def quality_classifier_job(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    known = docs.join(labels.where("label is not null"), "doc_id").where(~is_held_out())
    weights = train(known.select(F.col("doc_id").alias("id"), "text", "label"))
    return score(docs, weights).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
