"""Identify languages by the nearest of several centroids for each language.

A text is a vector of hashed byte n-grams of its words, weighted by inverse
document frequency and scaled to length one. Each language has a few
centroids, found by spherical k-means. The nearest centroid by cosine gives
the language; a text too far from all centroids is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.byte_text import BYTE_CODES, RangeHashes, fold_ascii, mix, slices

UNKNOWN = "und"
#: Texts with fewer n-grams lie farther from any centroid, and are accepted farther from it.
FULL_LENGTH = 1000
_WORD_CHARACTER = re.compile(r"[^\W\d_]")
# Everything in ASCII but letters counts as a space between words.
_CODES = fold_ascii()
_CODES[[b for b in range(128) if not chr(b).isalpha()]] = BYTE_CODES[32]


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the texts that are learned from, shared out evenly among the languages.

    A centroid needs at least ``least_share`` of its language's texts.

    A text is accepted down to ``slack`` times the cosine that all but ``outliers`` of its language's texts reach.
    With one language withheld from learning at a time, this rejects most of its texts and keeps those of the others.
    """

    order: int = 3
    bits: int = 12
    centroids: int = 4
    max_rows: int = 6_000
    least_share: float = 0.05
    rounds: int = 8
    slack: float = 0.5
    outliers: float = 0.01


@dataclass(frozen=True)
class Model:
    """``vectors`` holds a centroid in each row, ``limits`` the least cosine accepted by it."""

    languages: list[str]
    idf: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray


def counts(column: pa.Array, s: Settings) -> Iterator[tuple[int, int, np.ndarray]]:
    """Runs of texts with their n-gram counts, a row each."""
    size = 1 << s.bits
    for first, end, data, bounds in slices(column):
        kinds = (mix(RangeHashes(data, _CODES).every(s.order)) >> np.uint64(64 - s.bits)).astype(np.int64)
        out = np.zeros((end - first, size), np.float32)
        for k in range(end - first):
            out[k] = np.bincount(kinds[bounds[k] : max(bounds[k], bounds[k + 1] - s.order + 1)], minlength=size)
        yield first, end, out


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; digits and fractions such as ² or ½ are none."""
    return any(m[0].isalpha() for m in _WORD_CHARACTER.finditer(text or ""))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-9)[:, None]


def lenience(sizes: np.ndarray) -> np.ndarray:
    """The share of a full text's cosine that is expected of texts with so many n-grams."""
    return np.minimum(np.sqrt(sizes / FULL_LENGTH), 1)


def cluster(x: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids, and the cosine of each text to the nearest.

    The first texts are the starts; texts come in random order. A centroid that few texts
    belong to is dropped, since these may be in another language than their label says.
    """
    centroids = x[: s.centroids]
    for _ in range(s.rounds):
        near = (x @ centroids.T).argmax(1)
        centroids = unit(np.array([x[near == c].sum(0) if (near == c).any() else centroids[c] for c in range(len(centroids))]))
    held = np.bincount((x @ centroids.T).argmax(1), minlength=len(centroids))
    centroids = centroids[held >= min(s.least_share * len(x), held.max())]
    return centroids.astype(np.float32), (x @ centroids.T).max(1)


def usual_least(cosine: np.ndarray, sizes: np.ndarray, s: Settings) -> float:
    """The cosine, as of a full text, that all but the outliers reach; texts without n-grams don't count."""
    some = sizes > 0
    return min(float(np.quantile(cosine[some] / lenience(sizes[some]), s.outliers)), 1.0) if some.any() else 1.0


def train(labelled: DataFrame, s: Settings = Settings()) -> Model:
    """Learn from rows of ``id``, ``text`` and ``lang``; rows without either are left out.

    Each language gets an equal share of ``max_rows``, about evenly drawn by id.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count")).limit(s.max_rows).collect()}
    share = s.max_rows // max(len(sizes), 1)
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    wanted = F.lit(False)
    for lang, n in sizes.items():
        wanted = wanted | ((F.col("lang") == lang) & (place < int(1_000_000 * min(1.0, share / n))))
    drawn = labelled.where(wanted).select("text", "lang", place.alias("place"), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, x in counts(batch.column(0), s):
                rows = [r.astype(np.uint16).tobytes() for r in np.minimum(x, 65535)]
                yield pa.RecordBatch.from_arrays([batch.column(k).slice(first, end - first) for k in (1, 2)] + [pa.array(rows, pa.binary())], names=["lang", "place", "x"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        x = np.frombuffer(b"".join(table["x"].to_pylist()), np.uint16).reshape(table.num_rows, -1).astype(np.float32)
        idf = np.log((1 + len(x)) / (1 + (x > 0).sum(0))).astype(np.float32) + 0.1
        sizes = x.sum(1)
        x = unit(x * idf)
        lang = np.array(table["lang"].to_pylist(), object)
        for name in sorted(set(lang)):
            vectors, cosine = cluster(x[lang == name], s)
            least = usual_least(cosine, sizes[lang == name], s)
            k = len(vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * k), pa.array([idf.tobytes()] * k, pa.binary()), pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array([least] * k)],
                names=["lang", "idf", "vector", "least"],
            )

    features = drawn.select("text", "lang", "place").mapInArrow(run, "lang string, place bigint, x binary")
    found = features.repartition(1).sortWithinPartitions("lang", "place", "x").mapInArrow(fit, "lang string, idf binary, vector binary, least double").collect()
    if not found:
        return Model([], np.ones(1 << s.bits, np.float32), np.zeros((0, 1 << s.bits), np.float32), np.zeros(0))
    return Model(
        [r.lang for r in found],
        np.frombuffer(found[0].idf, np.float32),
        np.array([np.frombuffer(r.vector, np.float32) for r in found]),
        np.array([r.least * s.slack for r in found]),
    )


def identify(docs: DataFrame, model: Model, s: Settings = Settings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``lang_pred``, ``score`` and ``accepted`` for every row.

    ``lang_pred`` is the language of the nearest centroid and ``score`` its
    cosine. ``accepted`` is false for texts farther from it than nearly all texts
    its language was learned from, by a margin. Texts that are NULL or hold no letter are
    ``und`` with score 0, as is every text when nothing was learned. Repeated rows and
    NULL ids are kept, other columns ignored; an empty table gives an empty table.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        names = np.array([*m.languages, UNKNOWN], object)
        weighted = np.ascontiguousarray((m.vectors * m.idf).T)
        for batch in batches:
            texts = batch.column(1)
            for first, end, x in counts(texts, s):
                lettered = np.array([has_letter(t) for t in texts.slice(first, end - first).to_pylist()])
                sizes = x.sum(1)
                near, cosine = np.full(end - first, len(names) - 1), np.zeros(end - first)
                if m.languages:
                    dots = x @ weighted
                    x *= m.idf
                    dots /= np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-9)[:, None]
                    best = dots.argmax(1)
                    near = np.where(lettered, best, near)
                    cosine = np.where(lettered, np.clip(dots[np.arange(len(best)), best], 0, 1), 0.0)
                accepted = lettered & (cosine >= np.append(m.limits, 1.0)[near] * lenience(sizes))
                columns = [batch.column(0).slice(first, end - first), pa.array(names[near], pa.string()), pa.array(cosine.astype(float)), pa.array(accepted)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "lang_pred", "score", "accepted"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)


def is_held_out(id_col: str = "doc_id") -> Column:
    """One row in four, chosen by its id, is never learned from; a NULL id counts as held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def train_on_documents(docs: DataFrame) -> Model:
    """Learn from the documents with a language that are not held out."""
    return train(docs.where(~is_held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))


def language_id_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    return identify(docs, train_on_documents(docs)).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted")
