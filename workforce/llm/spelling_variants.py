"""Group the spelling variants of words that differ by one character.

Words of similar length are compared in tiles: the code points of two blocks of words form
padded matrices, from which the common beginning and the common end of every
pair are counted column by column. Two words are a single edit apart if these
together reach the longer length minus one. A single edit leaves the first or the
second half of a word as it was, so only words that share a half are dealt into
the same tiles, and the words of a common half into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import stored
from workforce.operators.joins import broadcast_if_small

#: ASCII letters, and the letters of western European languages with their neighbours × and ÷.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words in a block, and pairs of words that are compared at a time.
BLOCK, PAIRS_AT_ONCE = 4096, 1 << 21
#: Common halves that need several blocks are sent to all executors up to this number.
LARGE_HALVES = 1_000_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_runs(docs: DataFrame, pattern: str = LETTERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``word`` for each run of letters in the whole texts, with A-Z in lower case.

    NULL and empty texts have none.
    """
    lower = F.translate(F.col(text_col).cast("string"), _UPPER, _UPPER.lower())
    return docs.select(F.col(id_col), F.explode(F.regexp_extract_all(lower, F.lit(pattern), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n``, for words of enough characters and occurrences."""
    long_enough = words.where(F.length("word") >= min_length).select("word")
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _tiles(counted: DataFrame, min_length: int) -> DataFrame:
    """Each word once for every tile it takes part in: ``tile``, ``low``, ``high``, its own ``block``, ``short``, ``front``.

    The words of a tile share their first (``front``) or last half, counted for a word of length ``short``;
    they are that long or longer by one.
    """
    size = F.length("word")
    halves = counted.select("word", "n", F.explode(F.array(size, size - 1)).alias("short")).where(F.col("short") >= min_length)
    halves = halves.withColumn("front", F.explode(F.array(F.lit(True), F.lit(False))))
    half = F.floor(F.col("short") / 2).cast("int")
    part = F.when(F.col("front"), F.left("word", half)).otherwise(F.right("word", F.col("short") - half))
    halves = halves.withColumn("half", F.concat_ws(" ", "short", "front", part))
    crowded = halves.groupBy("half").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = halves.join(broadcast_if_small(crowded, LARGE_HALVES), "half", "left").fillna(1, "blocks")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return dealt.select(F.concat_ws(" ", low, high, "half").alias("tile"), low.alias("low"), high.alias("high"), "block", "short", "front", "word", "n")


def _codes(words: np.ndarray, sizes: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, padded behind, and those of the reversed words."""
    width = int(sizes.max())
    codes = words.astype(f"U{width}").view(np.uint32).reshape(len(words), width) + 2
    place = np.arange(width)
    inside = place < sizes[:, None]
    codes[~inside] = padding
    back = np.take_along_axis(codes, np.where(inside, sizes[:, None] - 1 - place, place), 1)
    return codes, back


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns are equal, for each row of ``a`` with each row of ``b``."""
    width = min(a.shape[1], b.shape[1])
    count = np.zeros((len(a), len(b)), np.min_scalar_type(width))
    same = np.ones(count.shape, bool)
    for k in range(width):
        same &= a[:, k, None] == b[None, :, k]
        if not same.any():
            break
        count += same
    return count


def single_edits(a: np.ndarray, b: np.ndarray, front_from: int = 0, front_below: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the words that differ by one inserted, deleted or replaced character.

    Only pairs with at least ``front_from`` and fewer than ``front_below`` equal leading characters count.
    """
    size_a, size_b = (np.array([len(w) for w in x]) for x in (a, b))
    codes_a, back_a = _codes(a, size_a, 0)
    codes_b, back_b = _codes(b, size_b, 1)
    found = []
    step = max(1, PAIRS_AT_ONCE // len(b))
    for k in range(0, len(a), step):
        front = _common(codes_a[k : k + step], codes_b).astype(np.int64)
        longer = np.maximum(size_a[k : k + step, None], size_b)
        near = (front + _common(back_a[k : k + step], back_b) >= longer - 1) & (front < longer) & (front >= front_from)
        near &= np.abs(size_a[k : k + step, None] - size_b) <= 1
        if front_below is not None:
            near &= front < front_below
        i, j = np.nonzero(near)
        found.append((i + k, j))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _meet(tile: dict[str, np.ndarray]) -> pa.RecordBatch | None:
    """The near words within one tile: for each word their number, and the most frequent."""
    words, n, block = tile["word"], tile["n"], tile["block"]
    low, high, short, front = (tile[c][0] for c in ("low", "high", "short", "front"))
    half = int(short) // 2
    shorter = np.array([len(w) == short for w in words])
    of, near = [], []
    for own, other in {(low, high), (high, low)}:
        rows, columns = np.flatnonzero(shorter & (block == own)), np.flatnonzero(block == other)
        if len(rows) and len(columns):
            # pairs that share both halves of their letters are left to the tiles of the first half
            i, j = single_edits(words[rows], words[columns], half if front else 0, None if front else half)
            i, j = rows[i], columns[j]
            longer = ~shorter[j]  # longer words are never rows, so their side of the pair is added here
            of += [i, j[longer]]
            near += [j, i[longer]]
    if not of or not sum(map(len, of)):
        return None
    of, near = np.concatenate(of), np.concatenate(near)
    order = sorted(range(len(words)), key=lambda k: (-n[k], words[k]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, of, rank[near])
    count = np.bincount(of, minlength=len(words))
    own = np.flatnonzero(count)
    form = np.array(order)[best[own]]
    columns = [pa.array(words[own], pa.string()), pa.array(count[own]), pa.array(words[form], pa.string()), pa.array(n[form])]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form", "form_n"])


def _meet_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles arrive one after another, and may go on in the next batch."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
        columns = {c: table[c].to_numpy() for c in table.column_names}
        starts = np.flatnonzero(np.append(True, columns["tile"][1:] != columns["tile"][:-1]))
        for first, end in zip(starts[:-1], starts[1:]):
            if end - first > 1 and (found := _meet({c: x[first:end] for c, x in columns.items()})):
                yield found
        rest = table.slice(starts[-1])
    if rest is not None and (found := _meet({c: rest[c].to_numpy() for c in rest.column_names})):
        yield found


def near_words(counted: DataFrame, min_length: int = 6) -> DataFrame:
    """``word``, ``n``, ``n_near``, and the most frequent near word ``form`` with its ``form_n``.

    Of near words that are equally frequent, the first in code-point order is taken.
    """
    tiles = _tiles(counted, min_length).repartition("tile").sortWithinPartitions("tile")
    found = tiles.mapInArrow(_meet_all, "word string, n_near bigint, form string, form_n bigint")
    found = found.select("word", F.lit(None).cast("bigint").alias("n"), "n_near", F.struct((-F.col("form_n")).alias("less"), "form").alias("best"))
    none = F.lit(None).cast("struct<less: bigint, form: string>")
    every = counted.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), none.alias("best"))
    merged = every.unionAll(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def follow(forms: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``root``, the last word that the forms lead to; no chain has more than ``longest`` steps."""
    now, reach = forms.select("word", F.col("form").alias("root")), 1
    while reach < longest:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = stored(now.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
        reach *= 2
    return now


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word, from a table with a ``word`` for each occurrence.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A word's form is its most frequent near
    word, if that occurs at least ``ratio`` times as often, else NULL. ``root`` follows the forms
    to the last; it is the word itself if it has no form. NULL words, other columns and the order of rows don't matter; an empty
    table gives an empty table.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    counted = stored(count_words(words, min_length, min_count), "spelling-words")
    near = stored(near_words(counted, min_length), "spelling-near")
    usual = F.col("form_n") >= ratio * F.col("n")
    near = near.select("word", "n", "n_near", F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n"))
    forms = near.where("form is not null")
    most = forms.agg(F.max("form_n")).first()[0] or 1
    roots = follow(forms, 1 + int(log(max(most / min_count, 1)) / log(ratio)))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
