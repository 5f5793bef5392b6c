"""Find licences in texts by matching marked-up licence templates.

A template is wording with two kinds of markup: ``<<optional words>>`` may be
absent, and ``{least-most}`` stands for that many arbitrary words. It is
compiled into an automaton over words. A text matches where all mandatory
words follow one another exactly, in any case and with any punctuation.
Besides, short phrases give a base label wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from workforce.llm.byte_text import RangeHashes, byte_classes, fold_ascii, hash_words, slices, tokens

_FOLDED = fold_ascii()
_CLASSES = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))

#: Phrases and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Labels and the wording of common licence notices and grants.
TEMPLATES = (
    ("cc-by-nc", "licensed under <<a>> <<the>> cc by nc <<{1-2}>>"),
    ("cc-by-nc", "licensed under <<a>> <<the>> creative commons attribution non commercial <<{1-2}>> <<international>> license"),
    ("cc-by", "licensed under <<a>> <<the>> creative commons attribution <<{1-2}>> <<international>> license"),
    ("mit-notice", "<<released>> <<licensed>> <<distributed>> under the <<terms of the>> mit license"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("gpl-notice", "licensed under the <<terms of the>> gnu general public license version {1-1}"),
    (
        "mit-grant",
        "permission is hereby granted free of charge to any person obtaining a copy of {1-12} and associated documentation files"
        " <<the software>> to deal in the software without restriction",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following"
        " conditions are met",
    ),
)


@dataclass(frozen=True)
class Automaton:
    """``steps[state]`` holds (word hash or None for any word, next state); ``free[state]`` the states reached without a word."""

    label: str
    steps: list[list[tuple[int | None, int]]]
    free: list[set[int]]
    first: frozenset[int]

    def longest(self, words: list[int], start: int) -> int:
        """Words in the longest match from ``start``, or 0."""
        states, found = self.free[0], 0
        for k in range(start, len(words)):
            states = {t for s in states for want, n in self.steps[s] if want is None or want == words[k] for t in self.free[n]}
            if not states:
                break
            if len(self.steps) - 1 in states:
                found = k + 1 - start
        return found


def compile_template(label: str, template: str) -> Automaton:
    """Build the automaton; a template must not begin with arbitrary words."""
    steps: list[list[tuple[int | None, int]]] = [[]]
    jumps: list[tuple[int, int]] = []

    def add(words: str) -> None:
        for word in words.split():
            least, most = map(int, m.groups()) if (m := re.fullmatch(r"\{(\d+)-(\d+)\}", word)) else (1, 1)
            want = None if m else int(hash_words([word.lower().encode()], _FOLDED)[0])
            optional_from = len(steps) - 1 + least
            for _ in range(most):
                steps[-1].append((want, len(steps)))
                steps.append([])
            jumps.extend((s, len(steps) - 1) for s in range(optional_from, len(steps) - 1))

    for k, part in enumerate(re.split(r"<<(.*?)>>", template)):
        begin = len(steps) - 1
        add(part)
        if k % 2:
            jumps.append((begin, len(steps) - 1))
    free = [{s} for s in range(len(steps))]
    for a, b in sorted(jumps, reverse=True):  # all jumps lead forward
        free[a] |= free[b]
    first = {want for s in free[0] for want, _ in steps[s]}
    if None in first or len(steps) - 1 in free[0]:
        raise ValueError(f"a template must begin with a word of its own: {template!r}")
    return Automaton(label, steps, free, frozenset(first))


def scan(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence labels of every text.

    Returns the id column, ``n_words``, ``n_base`` (places of all phrases),
    ``first_word`` and ``last_word`` (the first and last such place, in words),
    ``base_labels`` and ``labels`` (sorted arrays, the latter with those of the
    templates) and ``matched_words`` (words in the longest template match). NULL and
    empty texts have no words and no labels; repeated rows are kept, and other
    columns ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
        " base_labels array<string>, labels array<string>, matched_words bigint"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [compile_template(*t) for t in templates]
        most = max((len(a.steps) - 1 for a in automata), default=0)  # words in the longest possible match
        starts_with = np.array(sorted({h for a in automata for h in a.first}), np.uint64)
        wanted = [(hash_words([w.encode() for w in phrase.lower().split()], _FOLDED), label) for phrase, label in phrases]
        for batch in batches:
            keys = batch.column(0).to_pylist()
            rows = []
            for first, end, data, bounds in slices(batch.column(1)):
                starts, ends, of_text = tokens(data, bounds, _CLASSES)
                words = RangeHashes(data, _FOLDED)(starts, ends)
                text_of = np.repeat(np.arange(end - first), np.diff(of_text))
                places: dict[int, list[tuple[int, str]]] = {}
                for phrase, label in wanted:
                    n = len(words) - len(phrase) + 1
                    if n > 0:
                        hit = np.logical_and.reduce([words[k : n + k] == h for k, h in enumerate(phrase)])
                        for at in np.flatnonzero(hit & (text_of[:n] == text_of[len(phrase) - 1 :])).tolist():
                            places.setdefault(int(text_of[at]), []).append((at - int(of_text[text_of[at]]), label))
                matches: dict[int, list[tuple[int, str]]] = {}
                for at in np.flatnonzero(np.isin(words, starts_with)).tolist() if len(starts_with) else []:
                    k = int(text_of[at])
                    own = words[at : min(int(of_text[k + 1]), at + most)].tolist()
                    matches.setdefault(k, []).extend((n, a.label) for a in automata if own[0] in a.first and (n := a.longest(own, 0)))
                for k in range(end - first):
                    base, more = places.get(k, []), matches.get(k, [])
                    at, labels = [p for p, _ in base], {label for _, label in base}
                    rows.append((
                        keys[first + k], int(of_text[k + 1] - of_text[k]), len(base), min(at, default=None), max(at, default=None),
                        sorted(labels), sorted(labels | {label for _, label in more}), max((n for n, _ in more), default=0),
                    ))
            columns = list(zip(*rows)) if rows else [[]] * 8
            types = [batch.schema.field(0).type, *[pa.int64()] * 4, *[pa.list_(pa.string())] * 2, pa.int64()]
            names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "matched_words"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document.

    ``score`` is 1 where a template matches, one half for a phrase alone, else 0.
    """
    found = scan(spark.read.parquet(f"{root}/documents.parquet"))
    score = F.when(F.col("matched_words") > 0, 1.0).when(F.col("n_base") > 0, 0.5).otherwise(0.0)
    labels = [F.array_join(c, ",").alias(c) for c in ("base_labels", "labels")]
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", *labels, score.alias("score"))
