"""Rank all documents for each query by the terms they share.

Documents are indexed in segments that hold, for each term of the queries, a list of the
documents with it. A query first runs through its short lists, term at a time,
and sums up what they give each document. The sums then act as one more list with a known
highest entry, next to the long lists. All of these are followed document at a time, in
windows of documents, and lists whose highest entries together can't reach
the best documents found so far are only looked up for documents found elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.llm.byte_text import RangeHashes, byte_classes, fold_ascii, hash_words, slices, tokens
from workforce.llm.storage import stored

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERMS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A segment is closed at so many documents or list entries.
SEGMENT_DOCUMENTS, SEGMENT_ENTRIES = 50_000, 4_000_000
#: Lists are short while they hold together at most this share of a segment's documents.
SHORT_SHARE = 0.1
#: Documents that are followed at a time.
WINDOW = 4096
#: Queries whose terms are sent to the executors at a time.
QUERIES_AT_ONCE = 2000
_CLASSES = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
_CODES = fold_ascii()
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, all their terms, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray


def index(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Segments of rows of ``id`` and ``text``, with lists for the terms whose sorted hashes are given.

    ``ids`` and ``sizes`` describe the documents; ``terms``, ``holders``, ``places`` and ``counts`` hold the lists, one after another.
    """

    def segment(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        starts = np.cumsum([0, *(len(ids) for ids, *_ in parts)])
        ids, sizes = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        place = np.concatenate([p[2] + at for p, at in zip(parts, starts)])
        term, count = (np.concatenate([p[k] for p in parts]) for k in (3, 4))
        order = np.argsort(term, kind="stable")
        used, holders = np.unique(term, return_counts=True)
        columns = [
            pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]),
            pa.array([ids.tobytes()], pa.binary()), pa.array([sizes.tobytes()], pa.binary()),
            pa.array([used.tolist()], pa.list_(pa.int32())), pa.array([holders.tolist()], pa.list_(pa.int64())),
            pa.array([place[order].astype(np.int32).tobytes()], pa.binary()), pa.array([count[order].astype(np.int32).tobytes()], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["n_documents", "n_terms", "ids", "sizes", "terms", "holders", "places", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, documents, entries = [], 0, 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, data, bounds in slices(batch.column(1)):
                starts, ends, of_text = tokens(data, bounds, _CLASSES)
                words = RangeHashes(data, _CODES)(starts, ends)
                term = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
                known = hashes[term] == words
                of_row = np.repeat(np.arange(end - first), np.diff(of_text))
                pairs, count = np.unique(of_row[known] * len(hashes) + term[known], return_counts=True)
                parts.append((ids[first:end], np.diff(of_text), pairs // len(hashes), pairs % len(hashes), count))
                documents, entries = documents + end - first, entries + len(pairs)
                if documents >= SEGMENT_DOCUMENTS or entries >= SEGMENT_ENTRIES:
                    yield segment(parts)
                    parts, documents, entries = [], 0, 0
        if parts:
            yield segment(parts)

    shape = "n_documents bigint, n_terms bigint, ids binary, sizes binary, terms array<int>, holders array<bigint>, places binary, counts binary"
    return docs.mapInArrow(run, shape)


def statistics(segments: DataFrame, n_terms: int) -> Statistics:
    """Sums over all segments; one row for each query term comes to the driver."""
    total = segments.agg(F.sum("n_documents").alias("documents"), F.sum("n_terms").alias("terms")).first()
    held = segments.select(F.explode(F.arrays_zip("terms", "holders")).alias("x")).groupBy("x.terms").agg(F.sum("x.holders").alias("holders"))
    documents, weights = total.documents or 0, np.zeros(n_terms, np.int64)
    for r in held.collect():
        weights[r.terms] = floor(1000 * log((2 * documents + 2) / (2 * r.holders + 1)))
    return Statistics(documents, total.terms or 0, weights)


class Best:
    """The ``k`` highest scores so far; of equal ones those with the lowest ids."""

    def __init__(self, k: int):
        self.k = k
        self.ids = self.scores = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document needs to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def follow(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Add a query's best documents of one segment, given lists of document places and positive scores."""
    lists = sorted(lists, key=lambda x: len(x[0]))
    together = np.cumsum([len(at) for at, _ in lists])
    n_short = int(np.searchsorted(together, SHORT_SHARE * len(ids), "right"))
    long = lists[n_short:]
    if n_short:  # term at a time: the sums of the short lists become one list
        places, entry = np.unique(np.concatenate([at for at, _ in lists[:n_short]]), return_inverse=True)
        sums = np.zeros(len(places), np.int64)
        np.add.at(sums, entry, np.concatenate([x for _, x in lists[:n_short]]))
        long.append((places, sums))
    long.sort(key=lambda x: int(x[1].max()))
    reach = np.cumsum([0, *(int(x.max()) for _, x in long)])  # what the first lists can give a document at most
    for first in range(0, len(ids), WINDOW):
        # lists that can't make a document one of the best by themselves are skipped, and looked up below
        skipped = min(int(np.searchsorted(reach[1:], best.least, "left")), len(long))
        scores = np.zeros(min(WINDOW, len(ids) - first), np.int64)
        for places, x in long[skipped:]:
            a, b = np.searchsorted(places, (first, first + WINDOW))
            scores[places[a:b] - first] += x[a:b]
        found = np.flatnonzero(scores)
        total = scores[found]
        for k in range(skipped - 1, -1, -1):
            able = total + reach[k + 1] >= best.least
            found, total = found[able], total[able]
            if not len(found):
                break
            places, x = long[k]
            at = np.minimum(np.searchsorted(places, found + first), len(places) - 1)
            total = total + np.where(places[at] == found + first, x[at], 0)
        able = total >= best.least
        if able.any():
            best.add(ids[found[able] + first], total[able])


def rank(segments: DataFrame, queries: list[np.ndarray], s: Statistics, k: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of the best documents of each task; ``queries`` hold numbers of terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
                places, counts = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("places", "counts"))
                length = 50 + 50 * sizes * s.documents // max(s.terms, 1)
                scores = np.repeat(s.weights[row["terms"]], row["holders"]) * (1_000_000_000 * counts // (1000 * counts + 20 * length[places]))
                bounds = np.cumsum([0, *row["holders"]])
                lists = {t: (places[a:b], scores[a:b]) for t, a, b in zip(row["terms"], bounds, bounds[1:]) if scores[a:b].any()}
                for query, of_query in zip(queries, best):
                    if held := [lists[t] for t in query.tolist() if t in lists]:
                        follow(held, ids, of_query)
        for number, b in enumerate(best):
            if len(b.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(b.ids), number)), pa.array(b.ids), pa.array(b.scores)], names=["query", "id", "score"])

    return segments.mapInArrow(run, "query bigint, id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query.

    Returns the query's id, ``rank`` from 1, the document's id and ``score``. A term weighs more the fewer
    documents hold it; repeating it in a document adds less each time, and less in long documents.
    Equal scores rank by the document's id. Rows that repeat a query's id are one query with the terms of
    all; queries without terms have no results. Documents without an id are left out, those that
    are NULL or empty match nothing, and rows that repeat a document are ranked each. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    lower = F.translate(F.col(query_text_col).cast("string"), _UPPER, _UPPER.lower())
    found = queries.select(F.col(query_col).alias("item"), F.explode(F.regexp_extract_all(lower, F.lit(TERMS), F.lit(0))).alias("term"))
    found = found.groupBy("item").agg(F.collect_set("term").alias("terms"))
    blocks = -(-found.count() // QUERIES_AT_ONCE)
    kind = queries.schema[query_col].dataType.simpleString()
    parts = [_search(docs, found.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b).collect(), k, kind) for b in range(blocks)]
    result = parts[0] if parts else _named(docs.sparkSession.createDataFrame([], f"item {kind}, query bigint, id bigint, score bigint"))
    for part in parts[1:]:
        result = result.unionAll(part)
    return result.withColumnsRenamed({"item": query_col, "id": id_col})


def _search(docs: DataFrame, queries: list, k: int, kind: str) -> DataFrame:
    terms = sorted({t for q in queries for t in q.terms})
    if not terms:
        return _named(docs.sparkSession.createDataFrame([], f"item {kind}, query bigint, id bigint, score bigint"))
    hashes = hash_words([t.encode() for t in terms], _CODES)
    order = np.argsort(hashes)
    number = {terms[at]: n for n, at in enumerate(order.tolist())}
    segments = stored(index(docs, hashes[order]), "search-segments")
    numbered = [np.array(sorted(number[t] for t in q.terms)) for q in queries]
    best = rank(segments, numbered, statistics(segments, len(terms)), k)
    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    items = docs.sparkSession.createDataFrame([(n, q["item"]) for n, q in enumerate(queries)], f"query bigint, item {kind}")
    return best.join(F.broadcast(items), "query").select("item", "rank", "id", "score")


def _named(empty: DataFrame) -> DataFrame:
    return empty.select("item", F.lit(0).alias("rank"), "id", "score")


def lexical_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
