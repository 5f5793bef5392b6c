"""Find toxic documents by weak supervision.

Many weak voters look at a text: each one asks whether a word, or a beginning of
words, makes up at least some share of it. A label model estimates from their
agreement how often each voter is right and which of them merely repeat each
other. It treats the given annotations as one more voter, which may err and is
silent on most texts. A linear classifier over a wider lexicon than the voters'
then learns the probabilities that the label model gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.byte_text import RangeHashes, byte_classes, fold_ascii, mix, slices, tokens

# Words are runs of ASCII letters and of all bytes beyond ASCII.
_CLASSES = byte_classes(bytes(b for b in range(128) if not chr(b).isalpha()))
_CODES = fold_ascii()


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the texts that are learned from, about evenly drawn by id.

    ``beginnings`` are the lengths, in bytes, at which words are cut to find common stems.
    A voter's ``levels`` are shares of a text's words, in percent. Weaker correlations of voters than ``correlated`` are taken for chance.
    """

    bits: int = 20
    beginnings: tuple[int, ...] = (4, 5, 6, 7, 8)
    levels: tuple[float, ...] = (0.0, 0.2, 0.5, 1.0)
    max_rows: int = 12_000
    lexicon: int = 1024
    voters: int = 64
    correlated: float = 0.2
    label_steps: int = 25
    steps: int = 400
    l2: float = 1e-3


@dataclass(frozen=True)
class Model:
    """``weights`` by cue number, for each percent of a text's words that the cue makes up, and the ``bias``."""

    weights: np.ndarray
    bias: float


def cues(column: pa.Array, s: Settings) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts: first, end, cue numbers with a row for each word, and each text's bounds among the words."""
    mask = np.uint64((1 << s.bits) - 1)
    for first, end, data, bounds in slices(column):
        starts, ends, of_text = tokens(data, bounds, _CLASSES)
        hashes = RangeHashes(data, _CODES)
        found = [mix(hashes(starts, ends))] + [mix(hashes(starts, np.minimum(starts + k, ends)) + np.uint64(k)) for k in s.beginnings]
        yield first, end, (np.stack(found, 1) & mask).astype(np.int32), of_text


def shares(numbers: np.ndarray, of_text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct cues, and the percentage of words that each makes up."""
    for k in range(len(of_text) - 1):
        seen, count = np.unique(numbers[of_text[k] : of_text[k + 1]], return_counts=True)
        yield seen, 100 * count / max(of_text[k + 1] - of_text[k], 1)


def find_lexicon(annotated: DataFrame, s: Settings) -> list[tuple[int, float, float]]:
    """The cues that go best with the annotations: number, level, and correlation with the label.

    ``annotated`` holds ``text`` and ``label``. Counts are summed up in each task, then by Spark.
    """
    size, levels = 1 << s.bits, len(s.levels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((levels, 2, size), np.int32)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for first, _, numbers, of_text in cues(batch.column(0), s):
                for k, (seen, share) in enumerate(shares(numbers, of_text)):
                    for level, least in enumerate(s.levels):
                        held[level, labels[first + k], seen[share >= least]] += 1
        for level in range(levels):
            used = np.flatnonzero(held[level].any(0))
            columns = [pa.array(used), pa.array(np.full(len(used), s.levels[level])), *(pa.array(held[level, label, used].astype(np.int64)) for label in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["cue", "level", "clean", "toxic"])

    totals = annotated.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    n, n_toxic = totals.n, totals.toxic
    if not 0 < n_toxic < n:
        return []
    found = annotated.select("text", "label").mapInArrow(count, "cue bigint, level double, clean bigint, toxic bigint")
    found = found.groupBy("cue", "level").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    held = F.col("clean") + F.col("toxic")
    spread = F.sqrt(F.lit(float(n_toxic * (n - n_toxic))) * held * F.greatest(n - held, F.lit(1)))
    found = found.withColumn("fit", (F.col("toxic") * n - held * n_toxic) / spread).where("fit > 0 and toxic > 1")
    best = found.groupBy("cue").agg(F.max(F.struct("fit", "level")).alias("best"))
    rows = best.orderBy(F.desc("best.fit"), "cue").limit(s.lexicon).collect()
    return [(r.cue, r.best.level, r.best.fit) for r in rows]


def choose_voters(votes: np.ndarray, annotations: np.ndarray, s: Settings) -> list[int]:
    """Columns of ``votes`` that together reach as many kinds of toxic texts as possible.

    One after another is taken, and texts that have voters already count for less.
    """
    toxic, clean = votes[annotations == 1].astype(np.float32), votes[annotations == 0].sum(0)
    chosen, reached = [], np.zeros(len(toxic), np.float32)
    while len(chosen) < s.voters:
        gain = (0.5**reached) @ toxic - clean
        gain[chosen] = 0
        if (best := int(gain.argmax())) in chosen or gain[best] <= 0:
            break
        chosen.append(best)
        reached += toxic[:, best]
    return chosen


def label_probabilities(votes: np.ndarray, annotations: np.ndarray, s: Settings) -> np.ndarray:
    """The probability that each text is toxic, from voters that are right at unknown rates.

    ``votes`` has a column for each voter, which says toxic or nothing; ``annotations`` are 0, 1 or NaN.
    That all voters are silent is one observation, not one for each voter.
    Expectation and maximisation alternate; rates are counted on texts with an annotation, lest
    poor voters gain trust from texts that only they speak up on. Voters that speak up together, more
    often than chance within a class has it, count as fewer voters, by their correlations.
    """
    given = ~np.isnan(annotations)
    said = np.nan_to_num(annotations)
    usual = said[given].mean()
    silent = ~votes.any(1)
    probability = np.where(given, 0.05 + 0.9 * said, np.where(silent, usual, 0.5))
    for _ in range(s.label_steps):
        rates, errors, annotator, quiet = [], 0.0, [], []
        for p in (given * (1 - probability), given * probability):
            rate = (p @ votes + 0.1) / (p.sum() + 1)
            off = votes - rate
            errors = errors + (off * p[:, None]).T @ off
            rates.append(rate)
            quiet.append((p @ silent + 0.1) / (p.sum() + 0.2))
            annotator.append((p[given] @ said[given] + 0.1) / (p[given].sum() + 0.2))
        scale = np.sqrt(np.maximum(np.diag(errors), 1e-9))
        together = errors / np.outer(scale, scale)
        together[together < s.correlated] = 0
        np.fill_diagonal(together, 1)
        alike = np.maximum(votes @ together, 1)  # how many voters say the same thing in this text
        margin = (votes / alike) @ np.log(rates[1] / rates[0]) + np.log(usual / (1 - usual))
        margin += silent * np.log(quiet[1] / quiet[0])
        a0, a1 = np.clip(annotator, 1e-3, 1 - 1e-3)
        margin += given * np.where(said > 0, np.log(a1 / a0), np.log((1 - a1) / (1 - a0)))
        probability = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
    return probability


def fit_linear(x: np.ndarray, wanted: np.ndarray, s: Settings) -> np.ndarray:
    """Logistic regression on probabilities; the last column of ``x`` is the bias, which isn't shrunk."""
    w, total = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-8, np.float32)
    shrink = np.append(np.full(x.shape[1] - 1, s.l2, np.float32), np.float32(0))
    wanted = wanted.astype(np.float32)
    for _ in range(s.steps):
        gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -35, 35))) - wanted) / len(x) + shrink * w
        total += gradient * gradient
        w -= np.float32(0.5) * gradient / np.sqrt(total)
    return w


def train(rows: DataFrame, s: Settings = Settings()) -> Model:
    """Learn from rows of ``id``, ``text`` and ``label`` (0, 1, or NULL where nobody annotated the text).

    At most about ``max_rows`` rows are used. Without annotations of both kinds
    nothing can be learned, and every text scores 0.
    """
    rows = rows.select("id", F.col("text").cast("string").alias("text"), F.when(F.col("label").isin(0, 1), F.col("label").cast("int")).alias("label"))
    total = rows.count()
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    drawn = rows.where(place < int(1_000_000 * s.max_rows / total)) if total > s.max_rows else rows
    lexicon = find_lexicon(drawn.where("label is not null"), s)
    none = np.zeros(1 << s.bits, np.float32)
    if not lexicon:
        return Model(none, -35.0)
    column = np.full(1 << s.bits, -1, np.int32)
    column[[c for c, _, _ in lexicon]] = np.arange(len(lexicon))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, numbers, of_text in cues(batch.column(0), s):
                held, share = [], []
                for seen, part in shares(numbers, of_text):
                    known = column[seen] >= 0
                    held.append(column[seen[known]].tobytes())
                    share.append(part[known].astype(np.float32).tobytes())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, end - first), pa.array(held, pa.binary()), pa.array(share, pa.binary())], names=["label", "held", "share"])

    texts = drawn.select("text", "label").mapInArrow(look_up, "label int, held binary, share binary").collect()
    x = np.zeros((len(texts), len(lexicon) + 1), np.float32)
    for k, r in enumerate(texts):
        x[k, np.frombuffer(r.held, np.int32)] = np.frombuffer(r.share, np.float32)
    annotations = np.array([np.nan if r.label is None else r.label for r in texts])
    votes = (x[:, :-1] >= np.array([level for _, level, _ in lexicon], np.float32)) & (x[:, :-1] > 0)
    votes = votes[:, choose_voters(votes, annotations, s)].astype(float)
    x = np.minimum(x, 3)  # shares beyond this say no more
    x[:, -1] = 1
    learned = fit_linear(x, label_probabilities(votes, annotations, s), s)
    none[[c for c, _, _ in lexicon]] = learned[:-1]
    return Model(none, float(learned[-1]))


def score(docs: DataFrame, model: Model, s: Settings = Settings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, the probability that the text is toxic, for every row.

    NULL and empty texts get the score of the bias alone; repeated rows and
    NULL ids are kept, other columns ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            out = np.empty(batch.num_rows)
            for first, end, numbers, of_text in cues(batch.column(1), s):
                sums = np.concatenate([[0.0], np.cumsum(m.weights[numbers].sum(1, dtype=np.float64))])
                margin = 100 * (sums[of_text[1:]] - sums[of_text[:-1]]) / np.maximum(np.diff(of_text), 1) + m.bias
                out[first:end] = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], names=["id", "score"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def is_held_out(id_col: str = "doc_id") -> Column:
    """One row in five, chosen by its id, is never learned from; a NULL id counts as held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_job(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity of all documents, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    known = docs.where(~is_held_out()).join(labels, "doc_id", "left")
    model = train(known.select(F.col("doc_id").alias("id"), "text", "label"))
    return score(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
