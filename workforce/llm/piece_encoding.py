"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

Merging keeps an agenda of adjacent symbol pairs ordered by score, then by
position, and joins the first pair that still stands, until none is left. A
text is first cut where no piece of the vocabulary could span the cut, which
changes nothing in the result; each distinct part is then merged once per
task. Every merged part is checked against the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.byte_text import slices
from workforce.llm.chunk_cache import ChunkCache

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
NEVER = float("inf")


class PieceVocabulary:
    """Pieces, scores and byte fallback of a merge-type model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        if any(lib.is_unused(i) for i in ids):
            raise ValueError("vocabularies with unused pieces are not supported")
        plain = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.ranks = {p: -lib.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(lib.id_to_piece(i)[3:5], 16): i for i in ids if lib.is_byte(i)}
        self.unknown = lib.unk_id()
        self.surface = {i: lib.id_to_piece(i).replace(SPACE, " ").encode() for i in plain}
        self.surface |= {i: bytes([b]) for b, i in self.bytes.items()} | {self.unknown: " ⁇ ".encode()}
        self.cuts = self._cuts()

    def _cuts(self) -> re.Pattern:
        """Parts of a text such that no piece spans two of them.

        Parts end before a space, around line ends, and between a letter and a
        mark that follows a letter in no piece.
        """
        inner = {(a, b) for p in self.ids for a, b in zip(p, p[1:])}
        if any((b == SPACE and a != SPACE) or "\n" in (a, b) for a, b in inner):
            return re.compile(r"(?s).+")
        joined = {b for a, b in inner if re.match(r"[^\W\d_]", a)}
        ends = SPACE + "\n" + "".join(m for m in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" if m not in joined)
        return re.compile(f"{SPACE}*[^\\W\\d_]+(?=[{re.escape(ends)}]|\\Z)|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def merge(self, part: str) -> list[int]:
        """The ids of one part, by merging the best adjacent pair again and again."""
        symbols = self._merge_short(list(part)) if len(part) <= 64 else self._merge_long(list(part))
        out: list[int] = []
        for s in symbols:
            if (i := self.ids.get(s)) is not None:
                out.append(i)
            else:
                out += [self.bytes.get(b, self.unknown) for b in s.encode()] if self.bytes else [self.unknown]
        return out

    def _merge_short(self, symbols: list[str]) -> list[str]:
        """The agenda is a list in text order, whose first minimum is taken."""
        rank = self.ranks.get
        agenda = [rank(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            k = agenda.index(best)
            symbols[k] += symbols.pop(k + 1)
            del agenda[k]
            if k:
                agenda[k - 1] = rank(symbols[k - 1] + symbols[k], NEVER)
            if k < len(agenda):
                agenda[k] = rank(symbols[k] + symbols[k + 1], NEVER)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The agenda is a heap; entries whose symbols have changed since are passed over."""
        ranks, n = self.ranks, len(symbols)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(ranks[p], k, p) for k in range(n - 1) if (p := symbols[k] + symbols[k + 1]) in ranks]
        heapify(agenda)
        while agenda:
            _, k, piece = heappop(agenda)
            after = right[k]
            if not symbols[k] or after >= n or symbols[k] + symbols[after] != piece:
                continue
            symbols[k], symbols[after] = piece, ""
            right[k] = after = right[after]
            if after < n:
                left[after] = k
                if (p := piece + symbols[after]) in ranks:
                    heappush(agenda, (ranks[p], k, p))
            if (before := left[k]) >= 0 and (p := symbols[before] + piece) in ranks:
                heappush(agenda, (ranks[p], before, p))
        return [s for s in symbols if s]

    def parts(self, text: str) -> list[str]:
        return self.cuts.findall(text.replace(" ", SPACE))

    def check(self, parts: list[str], merged: list[list[int]]) -> None:
        """Compare with the library's ids of the same parts, set on lines of their own.

        A part that the library would encode differently raises an error, since
        every text that holds it would be wrong.
        """
        newline = self.bytes.get(10)
        kept = [(p, ids) for p, ids in zip(parts, merged) if p != "\n"]
        if newline is None or not kept:
            return
        start = self.library.encode("\n")  # the space put before every text, then the line end
        want = start + [i for k, (_, ids) in enumerate(kept) for i in ([newline] if k else []) + ids]
        if self.library.encode("\n" + "\n".join(p for p, _ in kept)) != want:
            for p, ids in kept:
                if self.library.encode("\n" + p) != start + ids:
                    raise ValueError(f"the library encodes {p!r} differently")

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; the space put before it is taken off."""
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")[1:]


class PieceEncoder:
    """Encodes texts part by part, remembering words and parts of words met before."""

    def __init__(self, vocabulary: PieceVocabulary, limit: int = 700_000):
        self.vocabulary, self.unchecked = vocabulary, []
        self.by_part = ChunkCache(self._part, limit)
        self.by_word = ChunkCache(lambda word: self.by_part.join(vocabulary.parts(" " + word)), limit)

    def _part(self, part: str) -> bytes:
        ids = self.vocabulary.merge(part)
        self.unchecked.append((part, ids))
        return np.array(ids, np.int32).tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        out = []
        for text in texts:
            if not text:
                out.append(b"")
            elif "  " in text or text[0] in (" ", SPACE) or text[-1] in (" ", SPACE) or SPACE in text:
                out.append(self.by_part.join(self.vocabulary.parts(" " + text)))
            else:  # words stand apart, so none can share a piece with the next
                out.append(self.by_word.join(text.split(" ")))
        if self.unchecked:
            self.vocabulary.check(*zip(*self.unchecked))
            self.unchecked.clear()
        return out


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder in each Python process, so that tasks share what it remembers."""
    return PieceEncoder(PieceVocabulary(model))


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text, and the text decoded from them.

    Returns the id column, ``ids`` (array of int) and ``decoded``. NULL and
    empty texts have no ids and decode to an empty text; other columns of
    ``docs`` are ignored, whatever their names, and repeated rows are kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(sent.value)
        surface = encode.vocabulary.surface
        pieces = pa.array([surface.get(i, b"") for i in range(max(surface) + 1)], pa.binary())
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for first, end, _, _ in slices(texts):
                codes = encode(texts.slice(first, end - first).to_pylist())
                bounds = np.cumsum([0, *map(len, codes)]) // 4
                ids = np.frombuffer(b"".join(codes), np.int32)
                decoded = decode_all(ids, bounds, pieces)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([keys.slice(first, end - first), lists, decoded], names=["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return out.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def decode_all(ids: np.ndarray, bounds: np.ndarray, pieces: pa.Array) -> pa.Array:
    """Decode many sequences at once: the surfaces of all ids, cut at the texts' bounds."""
    taken = pieces.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], np.int32)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int32)
    text = taken.buffers()[2].to_pybytes() if len(ids) else b""
    cuts = ends[bounds].tolist()
    return pa.array([text[a + 1 : b].decode(errors="replace") for a, b in zip(cuts, cuts[1:])], pa.string())


def piece_encoding_job(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = f.read()
    return encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
