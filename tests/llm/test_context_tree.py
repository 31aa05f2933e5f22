import itertools
import math
from collections import Counter

import numpy as np

from adlytics.llm import context_tree as c


def fitted(texts):
    values = c.grams(texts)[0]
    return c.ContextTree.fit([np.unique(values & ((1 << (8 * d + 8)) - 1), return_counts=True) for d in range(c.DEPTH + 1)])


def test_chances_of_all_bytes_add_up_to_one():
    tree = fitted(["the end of the thing", "then", "", "another thing"])
    for before in ("the t", "zzzzz", "", "q th"):
        context = int.from_bytes((bytes([c.EDGE]) * 5 + before.encode())[-5:], "big") << 8
        assert math.isclose((10 ** tree.log10(np.arange(256) + context)).sum(), 1, abs_tol=1e-9)


def test_estimate_is_that_of_the_sequential_rule():
    for zeros, ones in itertools.product(range(6), range(6)):
        chance, seen = 1.0, [0, 0]
        for bit in [0] * zeros + [1] * ones:
            chance *= (seen[bit] + 0.5) / (sum(seen) + 1)
            seen[bit] += 1
        assert math.isclose(c.log_estimate(np.array([zeros * 1.0]), np.array([ones * 1.0]))[0], math.log(chance), abs_tol=1e-6)


def test_base_scores_and_odd_rows(spark):
    learned = ["The end of the end", "the thing\tgoes on", None, "", "the " * 50]
    train = spark.createDataFrame([(t,) for t in learned], "text string")
    counts = c.corpus_counts(train)
    texts = [(1, "THE end é"), (2, None), (3, ""), (None, "unseen words only"), (1, "THE end é"), (5, "x" * 3000)]
    docs = spark.createDataFrame([(*t, "z") for t in texts], "doc_id bigint, text string, score string")
    rows = c.score_texts(docs, c.fit_context_tree(counts), counts).collect()
    seen = Counter(w for t in learned for w in [*(t or "").lower().split(), None])
    total, distinct = sum(seen.values()), len(seen)

    def expected(text):
        tokens = [*(text or "").lower().split(), None]
        return len(tokens), sum(seen[t] > 0 for t in tokens), round(sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens), 6)

    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == sorted(expected(t) for _, t in texts)
    assert all(r.score < 0 and r.train_tokens == total for r in rows)
    assert c.score_texts(docs.limit(0), c.fit_context_tree(counts), counts).count() == 0
    nothing = c.corpus_counts(train.limit(0))
    assert c.score_texts(docs, c.fit_context_tree(nothing), nothing).where("score < 0 and n_known = 0").count() == 6


def test_held_out_text_of_the_same_kind_is_predicted_better_than_shuffled_text(spark):
    words = ["alpha", "beta", "gamma", "delta", "of", "the"]
    text = lambda k: " ".join(words[(k * i + i * i) % 6] for i in range(60))
    tree = fitted([text(k) for k in range(30)])
    known, mixed = text(31), "".join(sorted(text(31), key=lambda x: hash((x, 3)) % 7))
    assert tree.log10(c.grams([known])[0]).sum() > 2 * tree.log10(c.grams([mixed])[0]).sum()


def test_scores_use_every_context_of_the_corpus_whatever_its_size(spark, monkeypatch):
    monkeypatch.setattr(c, "FREQUENT_GRAMS", 1 << 6)  # most contexts are joined
    learned = ["the quick zebra", *["a common line of text " * 500] * 40]
    counts = c.corpus_counts(spark.createDataFrame([(t,) for t in learned], "text string"))
    texts = ["the quick zebra", "a common zebra", "é", None, "the quick zebra"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tree = fitted(learned)
    for row in c.score_texts(docs, c.fit_context_tree(counts), counts).collect():
        assert math.isclose(row.score, tree.log10(c.grams([texts[row.doc_id] or ""])[0]).sum(), rel_tol=1e-6)
