"""Line quality, source audit and whitening on small made-up rows, against brute force."""

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm import line_quality, source_audit, whitening


# ---------------------------------------------------------------- line quality

def test_chain_likelihood_slope_and_marginals_match_all_labelings():
    rng = np.random.default_rng(1)
    sizes, labels = np.array([3, 1, 5, 2]), np.array([1, 0, 0, 1])
    features = line_quality.with_neighbours(rng.random((11, line_quality.FEATURES)), sizes)
    weights = rng.normal(size=features.shape[1] + 2)

    def paths(weights):
        for first, n in zip(np.cumsum(sizes) - sizes, sizes):
            own = features[first:first + n] @ weights[:-2]
            yield {p: own @ p + sum(weights[-2] * (a & b) + weights[-1] * (1 - (a | b)) for a, b in zip(p, p[1:]))
                   for p in itertools.product((0, 1), repeat=int(n))}

    def loss(weights):
        return sum((np.logaddexp.reduce(list(found.values())) - found[(y,) * n]) / n
                   for found, y, n in zip(paths(weights), labels, sizes))

    found = line_quality.loss_and_slope(weights, features, sizes, labels)
    assert found[0] == pytest.approx(loss(weights))
    step = 1e-5 * np.eye(len(weights))
    assert np.allclose(found[1:], [(loss(weights + s) - loss(weights - s)) / 2e-5 for s in step], atol=1e-6)
    expected = []
    for scores in paths(weights):
        share = np.exp(np.array(list(scores.values())) - np.logaddexp.reduce(list(scores.values())))
        expected += list(share @ np.array(list(scores)))
    assert np.allclose(line_quality.LineModel(weights).marginals(features, sizes), expected)


def test_quality_tells_junk_from_prose(spark):
    def text(i, good):
        words = ["river", "stone", "walks", "under", "light", "seven", "garden", "slowly"]
        line = " ".join(words[(i * k + k) % 8] for k in range(1, 9)) + "."
        return "\n".join([line, line[::-1], "and so on"]) if good else "\n".join(["BUY!! NOW!! $$$ BUY!!"] * 3)

    rows = [(i, text(i, i % 2), 1.0) for i in range(60)] + [(100, None, None), (101, "", None), (102, "x\n" * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None)], "doc_id long, quality int")
    model = line_quality.learn_quality(docs, labels)
    found = {r.doc_id: r for r in line_quality.score_quality(docs, model).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].predicted == i % 2 for i in range(40, 60))
    assert line_quality.learn_quality(docs, labels.where("quality = 1")) is None
    assert {r.score for r in line_quality.score_quality(docs, None).collect()} == {0.5}
    assert line_quality.score_quality(docs.limit(0), model).isEmpty()


# ---------------------------------------------------------------- source audit

def audit_by_hand(rows, documents, most):
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
        groups.add((lang, source))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holders[lang].items() if n >= documents]
        sources = sorted(s for l, s in groups if l == lang)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out += [(lang, s, part, item, -value, rank + 1) for rank, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("documents, most", [(2, 3), (1, 50), (1000, 5)])
def test_audit_equals_counting_by_hand(spark, documents, most):
    rng = np.random.default_rng(3)
    words = ["The", "the", "Éa", "éa", "ñu", "x", "Zed", "日本", "k-9", "a_b", "😀"] + [f"w{'abcdefghij'[i % 10]}{'klmno'[i % 5]}" for i in range(40)]
    rows = [(str(rng.choice(["en", "fr"])), f"s{min(int(rng.exponential(2)), 5)}",
             " ".join(rng.choice(words, rng.integers(0, 30)))) for _ in range(150)]
    rows += [(None, None, None), (None, "s1", "x"), ("en", "empty", "12 !"), ("de", "only", "a a a")] + rows[:5]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS value", "2 AS N")
    found = source_audit.audit_sources(docs, documents=documents, most=most)
    assert sorted(tuple(r) for r in found.collect()) == audit_by_hand(rows, documents, most)
    assert source_audit.audit_sources(docs.limit(0)).isEmpty()


def test_band_keeps_every_term_that_few_dominate():
    rng = np.random.default_rng(5)
    count, whole = rng.integers(1, 40, 2000), rng.integers(1, 40, 2000)
    ahead = [((count[:i] >= count[i]) & (whole[:i] <= whole[i])).sum() for i in range(2000)]
    assert list(source_audit.undominated(count, whole, 7)) == [i for i in range(2000) if ahead[i] < 7]


# ---------------------------------------------------------------- whitening

@pytest.mark.parametrize("size, spread", [(5, None), (40, "close"), (40, "steep")])
def test_whitening_equals_a_full_decomposition(spark, size, spread):
    rng = np.random.default_rng(size)
    scale = {None: np.ones(size), "close": 1 + np.arange(size) / 1000, "steep": 0.7 ** np.arange(size)}[spread]
    vectors = (rng.normal(size=(300, size)) * scale * 4).tolist()
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [1.0], [0.0] * size]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:20] + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    found = {r.vec_id: r for r in whitening.whiten(table).collect()}
    usable = [(i, v) for i, v, _ in rows if v and len(v) == size and None not in v and np.isfinite(v).all()]
    assert sorted(found) == [i for i, _ in usable]
    x = {i: np.floor(64 * np.array(v)).astype(int) + 1000000 for i, v in usable}
    fit = np.unique(np.array(list(x.values())), axis=0)
    centred = fit - fit.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / len(fit))
    values, parts = values[::-1][:16], parts[:, ::-1][:, :16]
    whole = np.array([found[i].whitened for i in x])
    expected = (np.array(list(x.values())) - fit.mean(axis=0)) @ parts / np.sqrt(values)
    assert np.allclose(whole * np.sign((whole * expected).sum(axis=0)), expected, atol=1e-7)
    for i, v in x.items():
        assert found[i].n == len(fit)
        assert int(found[i].deviation) == sum((len(fit) * int(a) - int(b)) ** 2 for a, b in zip(v, fit.sum(axis=0)))
    row = found[0]
    assert np.allclose(row.explained, values / (centred ** 2).sum() * len(fit), rtol=1e-9)
    assert row.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitening.whiten(table).collect()] == [[], []]
    assert whitening.whiten(table.limit(0)).isEmpty()
