"""Pack tokenised documents into fixed windows: concatenate, then cut.

All documents, each followed by an end id, form one long sequence of ids. A
first pass tokenises every text and notes the ids before it in its partition;
the partitions' totals, summed up in order, turn these into global offsets.
The second pass cuts the sequence at multiples of the window length. Only the
very last window can be short.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.llm.byte_text import slices
from workforce.llm.chunk_cache import ChunkCache
from workforce.llm.storage import stored

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 4096
END_ID = 2

_LETTERS = "a-zA-Zß-öø-ÿÀ-ÖØ-Þ"
_MARKS = r"0-9!-&(-/:-@\[-`{-~"
# Parts of a word that the tokenizer splits anyway: letters and marks, unless an apostrophe or another script is near.
_PARTS = re.compile(f"[{_LETTERS}]+(?=[{_MARKS}]|\\Z)|[{_MARKS}]+(?=[{_LETTERS}]|\\Z)|.+", re.S)
_SPACED = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_SPACED_LOWER = bytes.maketrans(b"\t\n\x0b\x0c\r" + bytes(range(65, 91)), b"     " + bytes(range(97, 123)))


class WordTokenizer:
    """Ids of texts by a tokenizer that drops white space, word by word.

    Words are looked up in lower case where that is what the tokenizer does
    itself; its special tokens are recognised in their own case only.
    """

    def __init__(self, definition: str, limit: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.lowers = '"Lowercase"' in definition
        self.width = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.by_part = ChunkCache(lambda p: np.array(self.library.encode(p, add_special_tokens=False).ids, self.width).tobytes(), limit)
        self.by_word = ChunkCache(lambda w: self.by_part.join([w] if "<|" in w else _PARTS.findall(w)), limit)

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        out = []
        for text in texts:
            # A-Z only: other letters are left to the tokenizer
            table = _SPACED_LOWER if self.lowers and "<|" not in (text or "") else _SPACED
            out.append(self.by_word.join((text or "").encode().translate(table).decode().split(" ")))
        return out


@lru_cache(maxsize=1)
def tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer in each Python process, so that tasks share what it remembers."""
    return WordTokenizer(definition)


def tokenise(docs: DataFrame, definition: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Per document its ids with the end id, and where they start in their partition."""
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(sent.value)
        part, before = TaskContext.get().partitionId(), 0
        end = np.array([end_id], encode.width).tobytes()
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for first, last, _, _ in slices(texts):
                ids = [x + end for x in encode(texts.slice(first, last - first).to_pylist())]
                n = np.array([len(x) for x in ids], np.int64) // encode.width.itemsize
                starts = before + np.cumsum(n) - n
                before += int(n.sum())
                columns = [keys.slice(first, last - first), np.full(len(n), part, np.int32), starts, n, pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["id", "part", "start", "n", "ids"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, f"id {kind}, part int, start bigint, n bigint, ids binary")


def cut(tokens: DataFrame, window: int) -> DataFrame:
    """Cut documents with global offsets into the pieces that fall into each window."""
    kind = tokens.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, n = (batch.column(k).to_numpy() for k in (1, 2))
            count = (at + n - 1) // window - at // window + 1
            row = np.repeat(np.arange(len(n)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            sequence = at[row] // window + nth
            first = np.maximum(sequence * window, at[row])
            length = np.minimum((sequence + 1) * window, at[row] + n[row]) - first
            start = first - at[row]
            ids = batch.column(3).to_pylist()
            pieces = []
            for r, s, k in zip(row.tolist(), start.tolist(), length.tolist()):
                wide = np.frombuffer(ids[r], np.dtype(f"<u{len(ids[r]) // int(n[r])}"))[s : s + k]
                pieces.append(wide.astype("<u4").tobytes())
            columns = [batch.column(0).take(pa.array(row)), start, length, pa.array(pieces, pa.binary()), n[row], sequence, first % window]
            names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    schema = f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return tokens.select("id", "at", "n", "ids").mapInArrow(run, schema)


def pack(docs: DataFrame, definition: str, window: int = WINDOW, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents, packed without gaps into windows of ``window`` ids.

    Each row is the part of one document that lies in one window: where it
    starts in the document, its length and ids (unsigned 32-bit, little-endian),
    the document's ids in all, the window and the place in it. NULL and empty
    texts take one id, the end id. Repeated rows are packed as often as they
    occur; an empty table gives no rows; other columns are ignored.
    """
    tokens = stored(tokenise(docs, definition, end_id, id_col, text_col), "packing")
    totals = tokens.groupBy("part").agg(F.max(F.col("start") + F.col("n")).alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("start"))  # one row a partition
    return cut(placed, window).withColumnRenamed("id", id_col)


def pack_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The pieces of ``pack`` with a checksum in place of their ids."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        packed = pack(docs, f.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document below ``root``."""
    return pack_digests(spark.read.parquet(f"{root}/documents.parquet"))
