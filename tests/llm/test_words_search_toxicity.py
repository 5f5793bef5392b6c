"""Spelling variants and ranked search against brute force; toxicity on held-out rows and made-up votes.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from workforce.llm import lexical_search, spelling_variants, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " ", "ÀÉÎ straßeñ×", "漢字 ٣ ½", "x" * 3000, "a\x00b", "Word " * 5, "chained " * 60 + "chaimed " * 15 + "chaimad " * 4]
SCHEMA = "doc_id long, text string, word string, n long, id string"


def rows_of(texts):
    return [(k, t, "clash", -1, "clash") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(11)
    words = ["".join(r.choice("aeinrst") for _ in range(r.randint(5, 9))) for _ in range(300)]
    out = []
    for _ in range(150):
        own = r.choices(words, [1 / (k + 1) for k in range(300)], k=r.randint(1, 150))
        for k in range(0, len(own), 9):  # single edits, at any place
            w, at = own[k], r.randrange(len(own[k]))
            own[k] = r.choice([w[:at] + w[at + 1 :], w[:at] + "o" + w[at:], w[:at] + "o" + w[at + 1 :]])
        out.append(" ".join(own).title())
    return [*out, out[0], out[0], *ODD, out[1] + " long" * 300_000]


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("block", [8, 4096])
def test_spelling_variants_equal_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 3 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    words = spelling_variants.word_runs(spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3))
    got = spelling_variants.spelling_variants(words, min_length=5, min_count=2, ratio=3).collect()
    assert len(form) > 100 and any(v in form for v in form.values())
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert len(got) == len(n)


def test_forms_must_not_lead_in_a_circle(spark):
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(spark.createDataFrame([("word",)], "word string"), ratio=1)


def best_by_brute_force(texts, queries, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    held = [Counter(terms(t)) for t in texts]
    sizes = [sum(c.values()) for c in held]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    out = []
    for q, text in queries.items():
        scores = defaultdict(int)
        for t in set(terms(text)):
            df = sum(t in c for c in held)
            weight = floor(1000 * log((2 * n + 2) / (2 * df + 1)))
            for d, c in enumerate(held):
                if c[t]:
                    scores[d] += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * sizes[d] * n // total)))
        first = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        out += [(q, place + 1, d, -s) for place, (s, d) in enumerate(first)]
    return out


def test_search_equals_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 4)  # several passes
    r = random.Random(3)
    vocabulary = sorted({w for t in texts[:150] for w in t.split()})
    queries = {k: " ".join(r.choices(vocabulary, k=3 * k + 1)) for k in range(10)}
    queries |= {10: None, 11: "", 12: "unheard", 13: texts[0], 14: "漢字 LONG word", 15: "word, x word"}
    items = spark.createDataFrame([(k, t, 0) for k, t in queries.items()], "item_id long, text string, rank int")
    docs = spark.createDataFrame([*rows_of(texts), (None, texts[0], "", 0, "")], SCHEMA).repartition(3)
    got = lexical_search.search(docs, items.unionAll(items.limit(3)), 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(x) for x in got.collect()) == best_by_brute_force(texts, queries, 7)


def test_lists_are_followed_to_the_same_end_in_any_window(monkeypatch):
    r = np.random.default_rng(0)
    ids = r.permutation(2000)
    for window in (16, 300, 4096):
        monkeypatch.setattr(lexical_search, "WINDOW", window)
        for _ in range(20):
            lists = []
            for share in r.choice([0.002, 0.02, 0.3, 0.9], 6):
                places = np.flatnonzero(r.random(2000) < share)
                if len(places):
                    lists.append((places, r.integers(1, 6, len(places)) * int(2 / share)))
            best = lexical_search.Best(10)
            lexical_search.follow(lists, ids, best)
            total = np.zeros(2000, np.int64)
            for places, x in lists:
                total[places] += x
            want = [(int(total[k]), int(ids[k])) for k in np.lexsort((ids, -total))[:10] if total[k]]
            assert list(zip(best.scores.tolist(), best.ids.tolist())) == want


def test_toxicity_on_held_out_rows(spark, data_dir):
    root = str(data_dir / "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held = [r for r in toxicity.toxicity_job(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([labels[r.doc_id] == r.predicted for r in held]) > 0.97
    assert np.mean([r.predicted for r in held if labels[r.doc_id]]) > 0.9


def test_label_model_weighs_voters_by_their_accuracy():
    """Ten copies of a poor voter don't outvote three good ones, and annotations that err are corrected."""
    r = np.random.default_rng(1)
    truth = r.random(5000) < 0.2
    good = [(truth & (r.random(5000) < 0.8)) | (r.random(5000) < 0.01) for _ in range(3)]
    poor = (truth & (r.random(5000) < 0.3)) | (r.random(5000) < 0.2)
    annotations = np.where(r.random(5000) < 0.3, truth ^ (r.random(5000) < 0.05), np.nan)
    votes = np.stack([*good, *[poor] * 10], 1).astype(float)
    found = toxicity.label_probabilities(votes, annotations, toxicity.Settings()) > 0.5
    given = ~np.isnan(annotations)
    assert np.mean(found == truth) > 0.97
    assert np.mean(found[given] == truth[given]) > np.mean(annotations[given] == truth[given])


def test_toxicity_of_odd_rows(spark, texts):
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    known = docs.selectExpr("doc_id as id", "case when doc_id % 2 = 0 then concat(text, ' villain') else text end as text", "int(doc_id % 2 = 0) as label")
    model = toxicity.train(known)
    got = {r.doc_id: r.score for r in toxicity.score(docs.unionAll(docs.limit(5)), model).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    assert got[150] == got[0] == got[151]
    assert max(r.score for r in toxicity.score(docs, toxicity.train(known.where("label = 0"))).collect()) < 1e-9


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame(rows_of(["some words"]), SCHEMA)
    items = some.selectExpr("doc_id as item_id", "text")
    assert spelling_variants.spelling_variants(spelling_variants.word_runs(none)).count() == 0
    assert lexical_search.search(none, items).count() == lexical_search.search(some, items.limit(0)).count() == 0
    model = toxicity.train(none.select("id", "text", F.lit(1).alias("label")))
    assert toxicity.score(none, model).count() == 0
