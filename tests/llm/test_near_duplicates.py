import itertools
import random

import pytest

from adlytics.llm import near_duplicates as n


def brute(docs, size, percent):
    """Component and number of shingles of each document, by comparing all pairs."""
    sets = {}
    for doc, text in docs:
        words = (text or "").split()
        sets[doc] = {tuple(words[i: i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    component = {doc: doc for doc in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted([component[a], component[b]])
            component = {k: low if v == high else v for k, v in component.items()}
    return {doc: (len(sets[doc]), component[doc]) for doc in sets}


@pytest.mark.parametrize("size, percent, block", [(3, 85, 1024), (5, 80, 7)])
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(n, "BLOCK", block)
    rng = random.Random(8)
    docs = []
    for base in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(3, 120))]
        for _ in range(rng.choice([1, 2, 25])):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 9)}"
            docs.append(" ".join(copy))
    rng.shuffle(docs)
    rows = [*enumerate(docs), (900, None), (901, " \n"), (902, "one"), (903, "ONE"), (904, "one two"), (905, "long " * 20_000)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in n.near_duplicates(frame, size, percent).collect()}
    assert found == brute([(d, t and t.lower()) for d, t in rows], size, percent)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f")], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in n.near_duplicates(docs).collect())
    assert found[1:] == [(2, 2, True), (2, 2, True), (7, 2, False)]
    assert sorted((r.doc_id or 0) for r in n.keep_one_of_each_group(docs).collect()) == [0, 2, 2]
    assert n.near_duplicates(docs.limit(0)).count() == 0
