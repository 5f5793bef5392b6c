"""Remove long byte strings that occur more than once in a set of documents.

Ranks of positions are refined at growing lengths, as in building a suffix
array by prefix doubling, and positions leave as soon as their rank is unique.
To keep the sorted tables smaller than the texts, only some positions enter:
among the positions in which a string of the wanted length could be told from
others, the one with the least hash stands for it, so equal strings choose the same place.

1. Positions are ranked by the ``FIRST`` bytes that follow them.
2. Those that remain are ranked by the whole stretch they stand for, together with
   the first rank. Equal stretches repeat from end to end.
3. Where a repeated passage begins or ends, stretches differ although their
   first ranks agree. They are split into short blocks, which are ranked by what
   all their strings share, and again as a whole.
4. In blocks that still differ, each string of the wanted length is ranked itself.

Ranks are hashes; each comparison holds a pair of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.byte_text import RangeHashes, mix, slices
from workforce.llm.storage import stored
from workforce.operators.joins import mark_possible, possible_matches

#: Bytes of the hash that chooses positions, and of the first rank.
CHOOSING, FIRST = 32, 64
#: Consecutive strings in a block.
BLOCK = 16


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts of ``length``-byte strings that choose the same position.

    Returns for each run its text, first start, number of starts, how far the
    chosen position lies behind the first start, first rank and the rank of the whole stretch.
    """
    hashes = RangeHashes(data)
    width = length - FIRST + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 6
    place = np.arange(len(data) - CHOOSING + 1, dtype=np.uint64)
    order = (mix(hashes.every(CHOOSING)) >> np.uint64(32) << np.uint64(32)) | place
    chosen = (sliding_least(order, width)[: len(data) - length + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.concatenate([np.arange(a, max(a, b - length + 1)) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 6
    chosen = chosen[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin, at = starts[first], chosen[first]
    text = np.searchsorted(bounds, begin, "right") - 1
    rank = mix(hashes(at, at + FIRST))
    whole = mix(hashes(begin, begin + count - 1 + length) + mix((at - begin).astype(np.uint64) << np.uint64(32) | count.astype(np.uint64)))
    return text, begin - bounds[text], count, at - begin, rank.view(np.int64), whole.view(np.int64)


def ranked_positions(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in slices(batch.column(1)):
                text, begin, count, ahead, rank, whole = stretches(data, bounds, length)
                columns = [batch.column(0).take(pa.array(first + text)), begin, count.astype(np.int16), ahead.astype(np.int16), rank, whole]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["id", "begin", "n", "ahead", "rank", "whole"])

    return docs.select("id", "text").mapInArrow(run, "id bigint, begin bigint, n smallint, ahead smallint, rank bigint, whole bigint")


def blocks_of(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Split stretches into blocks.

    ``edges`` holds ``id``, ``begin``, ``n``, ``ahead``, ``rank`` and ``alone``. Each block has
    the rank of its ``core``, which all its strings hold, of the ``whole`` block, and
    of each of its ``strings``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in slices(batch.column(1)):
                hashes = RangeHashes(data)
                own = batch.column(2).slice(first, end - first)
                row = np.repeat(np.arange(end - first), own.value_lengths().to_numpy())
                begin, n, ahead, rank, alone = (own.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(5))
                each = np.repeat(np.arange(len(n)), n)
                nth = np.arange(len(each)) - np.repeat(np.cumsum(n, dtype=np.int64) - n, n)
                at = begin[each] + nth + bounds[row[each]]
                block = (ahead[each] - nth) // BLOCK  # counted back from the chosen position, so equal strings are in equal blocks
                new = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (each[1:] != each[:-1]))) if len(each) else each
                size = np.diff(np.append(new, len(each)))
                edge, start = each[new], at[new]
                chosen = start + ahead[edge] - nth[new]
                last = chosen - BLOCK * block[new]  # where the last string of a full block starts
                core = hashes(last, last - BLOCK + 1 + length)
                whole = mix(hashes(start, start + size - 1 + length) + mix((chosen - start).astype(np.uint64) << np.uint64(32) | size.astype(np.uint64)))
                strings = pa.ListArray.from_arrays(pa.array(np.append(new, len(each)), pa.int32()), pa.array(hashes(at, at + length).view(np.int64)))
                columns = [batch.column(0).take(pa.array(first + row[edge])), start - bounds[row[edge]], rank[edge], core.view(np.int64), whole.view(np.int64), alone[edge], strings]
                names = ["id", "start", "rank", "core", "whole", "alone", "strings"]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    by_text = edges.groupBy("id").agg(F.collect_list(F.struct("begin", "n", "ahead", "rank", "alone")).alias("edges"))
    chosen = possible_matches(docs, edges, ["id"]).join(by_text, "id").select("id", "text", "edges")
    return chosen.mapInArrow(run, "id bigint, start bigint, rank bigint, core bigint, whole bigint, alone boolean, strings array<bigint>")


def matching(blocks: DataFrame, cores: DataFrame) -> DataFrame:
    """The blocks whose rank and core are among ``cores``."""
    return possible_matches(blocks, cores, ["rank", "core"]).join(cores, ["rank", "core"])


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """``id``, ``first`` and ``last``: ranges of starts of strings that occur elsewhere too."""
    positions = ranked_positions(docs, length)
    shared = stored(positions.groupBy("rank").agg(F.count("*").alias("k")).where("k > 1").select("rank"), "substring-ranks")
    left = stored(possible_matches(positions, shared, ["rank"]), "substring-positions")
    wholes = left.groupBy("rank", "whole").agg(F.count("*").alias("k"), F.min(F.struct("id", "begin", "n", "ahead")).alias("one"))
    wholes = stored(wholes, "substring-stretches")
    repeated = left.join(wholes.where("k > 1").select("rank", "whole"), ["rank", "whole"])
    repeated = repeated.select("id", F.col("begin").alias("first"), (F.col("begin") + F.col("n") - 1).alias("last"))

    # one stretch of each kind is enough to look for the strings it shares with others
    several = wholes.groupBy("rank").agg(F.count("*").alias("kinds")).where("kinds > 1").select("rank")
    edges = stored(wholes.join(several, "rank").select("one.*", "rank", (F.col("k") == 1).alias("alone")), "substring-edges")
    blocks = stored(blocks_of(docs, edges, length), "substring-blocks")
    kinds = blocks.groupBy("rank", "core", "whole").agg(F.count("*").alias("k"))
    mixed = stored(kinds.groupBy("rank", "core").agg(F.sum("k").alias("k"), F.count("*").alias("kinds")).where("k > 1"), "substring-cores")
    same = blocks.select("id", "start", "rank", "core", "alone", F.size("strings").alias("n"))
    same = matching(same.where("alone"), mixed.where("kinds = 1").select("rank", "core"))
    same = same.select("id", F.col("start").alias("first"), (F.col("start") + F.col("n") - 1).alias("last"))

    differ = matching(blocks, mixed.where("kinds > 1").select("rank", "core"))
    strings = differ.select("id", "start", "rank", "alone", F.posexplode("strings").alias("nth", "string"))
    strings = stored(strings.select("id", (F.col("start") + F.col("nth")).alias("first"), "rank", "alone", "string"), "substring-strings")
    twice = strings.groupBy("rank", "string").agg(F.count("*").alias("k")).where("k > 1").select("rank", "string")
    single = strings.where("alone").join(twice, ["rank", "string"]).select("id", "first", F.col("first").alias("last"))
    return repeated.unionAll(same).unionAll(single)


def remove_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string found at two places or more.

    Overlapping places count, within one document too; strings never reach
    across documents and are judged on the texts as given, so all copies go. Returns the
    id column, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the
    remaining bytes). With ``whole_characters`` the rest of a character that a run
    cuts is dropped too, so ``kept`` is valid text. NULL counts as empty. Rows
    without an id are left out, and rows that repeat an id must repeat its text.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column(2)
            for begin, end, data, bounds in slices(batch.column(1)):
                rows = []
                for k in range(end - begin):
                    text, own = data[bounds[k] : bounds[k + 1]], ranges[begin + k]
                    if not own.is_valid or not len(own):
                        rows.append((len(text), 0, 0, text.tobytes()))
                        continue
                    first, last = (own.values.field(c).to_numpy() for c in range(2))
                    covered = np.bincount(first, minlength=len(text) + 1) - np.bincount(last + length, minlength=len(text) + 1)
                    gone = np.cumsum(covered)[:-1] > 0
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = text[~gone].tobytes()
                    if whole_characters:
                        runs = np.split(np.arange(len(text)), np.flatnonzero(gone[1:] != gone[:-1]) + 1)
                        kept = b"".join(text[r].tobytes().decode(errors="ignore").encode() for r in runs if not gone[r[0]])
                    rows.append((len(text), int(gone.sum()), spans, kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 3, pa.binary()])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = stored(repeated_starts(docs, length), "substring-ranges")
    ranges = found.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    marked = mark_possible(docs, found, ["id"], "touched")
    touched = marked.where("touched").join(ranges, "id", "left").select("id", "text", "ranges")
    whole = marked.where("not touched").select("id", "text", F.lit(None).cast(touched.schema["ranges"].dataType).alias("ranges"))
    out = touched.unionAll(whole).mapInArrow(run, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return out.withColumnRenamed("id", id_col)


def substring_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated 200-byte strings from all documents, with a digest of what is left."""
    out = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
