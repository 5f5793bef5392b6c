"""The language-model operators against brute force, round trips and held-out rows.

All texts here are made up for the tests, the damaged ones on purpose.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from workforce.llm import (
    components,
    embedding_dedup,
    language_id,
    license_scan,
    packing,
    piece_encoding,
    quality_classifier,
    quality_rules,
    substring_dedup,
    url_filter,
)

SPACE = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " ", "\n\t ", "a", "é", "漢字かな交じり文", "x" * 3000, "one two", "ONE\ttwo ", "a\x00b \x1c\x85\xa0c", "🤷🏽‍♀️ <|endoftext|> ▁ #*$%"]


def sentence(r, words, n):
    return " ".join(r.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = ["".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 8))) for _ in range(400)]
    out = [sentence(r, words, r.randint(20, 300)) for _ in range(60)]
    passage = sentence(r, words, 70)
    out += [f"{sentence(r, words, 30)}\n{passage}\n{sentence(r, words, r.randint(1, 200))}" for _ in range(15)]
    base = sentence(r, words, 200).split()
    for k in range(40):  # variants of one text with a growing number of changed words
        own = list(base)
        for _ in range(k % 8):
            own[r.randrange(len(own))] = r.choice(words) + "x"
        out.append(" ".join(own))
    return [*out, out[0], out[0].upper(), *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 3 else None, "s", -1, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, id string").repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_piece_encoding_equals_the_library(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE), "rb") as f:
        model = f.read()
    library = piece_encoding.PieceVocabulary(model).library
    got = by_id(piece_encoding.encode_pieces(docs, model))
    for k, t in enumerate(texts):
        want = library.encode(t or "")
        assert got[k].ids == want and got[k].decoded == library.decode(want)


def test_packing_is_gapless_and_equals_the_tokenizer(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    library = packing.WordTokenizer(definition).library
    found, windows = defaultdict(list), defaultdict(list)
    for p in packing.pack(docs, definition, window=64).collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        found[p.doc_id].append((p.start, ids))
        windows[p.sequence_id].append((p.offset, p.length))
    for k, t in enumerate(texts):
        assert sum((ids for _, ids in sorted(found[k])), []) == library.encode(t or "", add_special_tokens=False).ids + [packing.END_ID]
    for k, pieces in windows.items():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)]).tolist()]
        assert [at for at, _ in sorted(pieces)] == ends[:-1]
        assert ends[-1] == 64 or k == max(windows)


def test_repeated_strings_are_removed_exactly(docs, texts):
    length = 200
    data = {k: (t or "").encode() for k, t in enumerate(texts)}
    places = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    got = by_id(substring_dedup.remove_repeats(docs, length))
    assert sum(r.n_removed > 0 for r in got.values()) > 40
    for k, t in data.items():
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if places[t[i : i + length]] > 1:
                gone[i : i + length] = True
        assert bytes(got[k].kept) == bytes(b for b, g in zip(t, gone) if not g)
        assert (got[k].n_bytes, got[k].n_removed) == (len(t), gone.sum())


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    r = np.random.default_rng(3)
    x = r.normal(size=(60, 16))
    x = np.vstack([x, x[:40] + r.normal(size=(40, 16)) * 0.2, np.repeat(x[:1], 30, 0), x[:1] * 3])
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16]
    got = by_id(embedding_dedup.link_embeddings(spark.createDataFrame(rows + [(1000 + k, v) for k, v in enumerate(bad)], "vec_id long, embedding array<double>")), "vec_id")
    u = x / np.linalg.norm(x, axis=1)[:, None]
    a, b = np.nonzero((u @ u.T >= 0.95) & ~np.eye(len(u), dtype=bool))
    assert [got[k].n_links for k in range(len(x))] == np.bincount(a, minlength=len(x)).tolist()
    assert [got[k].component_id for k in range(len(x))] == components.smallest_reachable(a, b, np.arange(len(x))).tolist()
    assert all((got[1000 + k].n_links, got[1000 + k].component_id) == (0, 1000 + k) for k in range(len(bad)))


def test_components_of_a_long_path(spark):
    path = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components.components(path).collect()} == {0}


def test_text_statistics_equal_brute_force(docs, texts, spark):
    more = ["a b c d e f " * 30, "x\nx\n\n y\nx", "q " * 12]
    df = docs.select("doc_id", "text").unionAll(spark.createDataFrame([(900 + k, t) for k, t in enumerate(more)], "doc_id long, text string"))
    got = by_id(quality_rules.text_statistics(df))
    for k, t in [*enumerate(texts), *((900 + k, t) for k, t in enumerate(more))]:
        w = re.findall(SPACE, t or "")
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (t or "").split("\n") if re.search(SPACE, x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[k][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_outliers_are_rejected(spark, texts):
    rows = [(k, t, "en", "s") for k, t in enumerate(texts[:60])] + [(99, "| ".join(texts[0].split()), "en", "s"), (100, texts[1], None, None)]
    got = by_id(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [k for k, r in got.items() if not r.kept] == [99]


def test_a_cluster_of_outliers_is_rejected(spark):
    """A fifth of a group lies close together, far from the rest, and along the widest feature."""
    r = np.random.default_rng(2)
    usual, odd = r.normal(0, (1, 0.1), (800, 2)), r.normal((1, 3), 0.05, (200, 2))
    rows = [(k, float(x), float(y), g) for g in "ab" for k, (x, y) in enumerate(np.vstack([usual, odd]))]
    df = spark.createDataFrame(rows, "id long, x double, y double, g string")
    far = quality_rules.robust_distances(df, {"x": 0.05, "y": 0.05}, ["g"])
    got = {(r.g, r.id): r.distance for r in far.collect()}
    assert len(got) == 2000 and min(d for (_, k), d in got.items() if k >= 800) > 60 > np.quantile([d for (_, k), d in got.items() if k < 800], 0.999)


def test_languages_and_quality_on_held_out_rows(spark, data_dir):
    root = str(data_dir / "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language_id.language_id_job(spark, root).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held]) > 0.97
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held = [r for r in quality_classifier.quality_classifier_job(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([labels[r.doc_id] == r.predicted for r in held]) > 0.85


@pytest.mark.parametrize("withheld", ["de", "en", "es", "fr"])
def test_a_language_that_was_not_learned_is_rejected(spark, data_dir, withheld):
    rows = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).where("lang is not null and text rlike '[a-z]'")
    model = language_id.train_on_documents(rows.where(F.col("lang") != withheld))
    held = rows.where(language_id.is_held_out())
    truth = {r.doc_id: r.lang for r in held.select("doc_id", "lang").collect()}
    accepted = {known: [] for known in (True, False)}
    for r in language_id.identify(held, model).collect():
        accepted[truth[r.doc_id] != withheld].append(r.accepted)
    assert np.mean(accepted[False]) < 0.3 and np.mean(accepted[True]) > 0.98


def test_only_letters_count_as_letters():
    assert [language_id.has_letter(t) for t in (None, "", "² ½ ① 12_", "½ a", "ß", "語", "x" * 2_000_000)] == [False] * 3 + [True] * 4


def test_models_without_training_rows(docs):
    none = docs.where("false").select(F.col("doc_id").alias("id"), "text", "lang", F.lit(1).alias("label"))
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(none)).collect()} == {"und"}
    assert {r.score for r in quality_classifier.score(docs, quality_classifier.train(none)).collect()} == {0.5}


def test_license_templates(spark):
    made_up = [
        "Licensed under the Apache License, Version 2.0.", "see the MIT-License file", "licensed under CC BY-NC 4.0", "licensed under nothing",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this tool and associated documentation files,"
        " to deal in the Software without restriction", None, "mit mit license general public license",
    ]
    got = by_id(license_scan.scan(spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")))
    assert [got[k].labels for k in range(7)] == [["apache", "apache-2.0"], ["mit"], ["cc-by-nc"], [], ["mit-grant"], [], ["gpl", "mit"]]
    assert (got[6].n_words, got[6].n_base, got[6].first_word, got[6].last_word) == (6, 2, 1, 3)


def test_long_license_templates_match(spark):
    made_up = [f"term{k}" for k in range(450)]
    template = " ".join([*made_up[:300], "<<" + " ".join(made_up[300:449]) + ">>", made_up[449]])
    texts = [" ".join(["so", *made_up, "end"]), " ".join([*made_up[:300], made_up[449]]), " ".join(made_up[:449])]
    got = by_id(license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), (), [("full", template)]))
    assert [(got[k].labels, got[k].matched_words) for k in range(3)] == [(["full"], 450), (["full"], 301), ([], 0)]


def test_url_rules_and_reputation(spark):
    urls = ["https://A.Example.com/en/1?x", "http://www.example.com/en/", "ftp://x.net/es/#a", "nothing", None, "http://b.org?q=/x", "http://blocked.net/de/"]
    urls += ["http://blocked.net/fr/1"] * 40 + ["http://fine.net/de/1"] * 40
    got = by_id(url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")), "page_id")
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(7)] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("x.net", "/es/", "net/es/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("b.org", "", None, "allow"),
        ("blocked.net", "/de/", None, "block"),
    ]
    assert got[60].verdict == "allow"


def test_hash_ranges_are_position_independent():
    from workforce.llm.byte_text import RangeHashes, slices

    (_, _, data, bounds), = slices(pa.array(["abcabc", None, "xabc"]))
    h = RangeHashes(data)(np.array([0, 3, 7]), np.array([3, 6, 10]))
    assert len(set(h.tolist())) == 1 and bounds.tolist() == [0, 6, 6, 10]


def test_prior_strength_follows_the_spread_of_hosts(spark):
    """Hosts that are all alike trust the prior; hosts that are all good or all bad trust themselves."""
    pages = lambda blocked: spark.range(400).selectExpr("concat('h', id % 20, '.example.org') as host", f"{blocked} as blocked")
    alike = url_filter.reputations(pages("cast(id div 20 % 2 as int)")).collect()
    split = url_filter.reputations(pages("cast(id % 2 as int)")).collect()
    assert len(alike) == len(split) == 20
    assert min(r.weight for r in alike) > 500 and max(r.weight for r in split) < 30
    assert all(abs(r.share - int(r.host[1:].split(".")[0]) % 2) < 0.1 for r in split)


def test_pipeline_stages_on_odd_rows(spark, texts):
    """NULLs in any column, empty and very long texts, repeated rows and a further column pass through every stage."""
    rows = [(k, t, "en" if k % 5 else None, "s" if k % 7 else None, len(t or ""), f"extra {k}") for k, t in enumerate([*texts, texts[3] + " more" * 400_000])]
    rows += [rows[1], rows[2], rows[2], (None, texts[4], "en", "s", 1, None), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string").repartition(3)
    ids = {r[0] for r in rows}
    for table in (docs, docs.where("doc_id < 0")):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, table, "").collect()
            assert {r.doc_id for r in kept} <= ids and bool(kept) == (table is docs), name
            if name != "packing":
                assert list(stage(spark, table.limit(0), "").columns) == docs.columns, name


def test_pipeline_keeps_one_row_of_a_repeated_document(spark, texts):
    """A document that is delivered several times goes on as if it came once."""
    rows = [(k, t, "en", "s", len(t)) for k, t in enumerate([*texts[:60], " ".join(texts[0].split()[:18])])]
    once = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    again = once.where("doc_id in (3, 4, 60)")
    kept = corpus_pipeline.drop_near_copies(spark, once.unionAll(again).unionAll(again), "")
    assert sorted(kept.collect()) == sorted(once.collect())
    passages = corpus_pipeline.drop_repeated_passages(spark, kept.where("doc_id > 0"), "")
    assert sorted(passages.collect()) == sorted(once.where("doc_id > 0").collect())
