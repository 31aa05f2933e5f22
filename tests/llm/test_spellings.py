import random
import re
import zlib
from collections import Counter

import pytest

from adlytics.llm import spellings


def near(a, b):
    """Whether one edit turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute(docs, min_length=5, min_count=3):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    forms, rows = {}, {}
    for w, n in words.items():
        others = [o for o in words if near(w, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
        rows[w] = [forms[w], None, n, len(others), words[forms[w]] if forms[w] else None]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        rows[w][1] = root
    return {w: tuple(r) for w, r in rows.items()}


@pytest.mark.parametrize("blocks", [1 << 22, 8])
def test_same_variants_as_comparing_all_words(spark, monkeypatch, blocks):
    monkeypatch.setattr(spellings, "BLOCKS", blocks)
    rng = random.Random(2)
    stems = ["".join(rng.choices("abeéÉÿ", k=rng.randint(4, 9))) for _ in range(40)] + ["x" * 70, "x" * 71, "x" * 69 + "y"]
    variants = stems + [s[:i] + rng.choice("abz") + s[i + rng.randint(0, 1):] for s in stems for i in (0, 2, len(s))]
    weights = [rng.choice([1, 2, 5, 30]) for _ in variants]
    docs = [(i, " ".join(w.title() if rng.random() < 0.1 and w.isascii() else w for w in rng.choices(variants, weights, k=30))) for i in range(250)]
    docs += [(900, None), (901, ""), (902, "1234 ××××× " * 5), (903, "again " * 30_000)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, word int")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.spelling_variants(frame).collect()}
    assert found == brute(docs)
    assert any(form and root != form for form, root, *_ in found.values())


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "colour"), (1, "colour"), (None, "colour colour color"), (None, None)], "doc_id bigint, text string")
    assert [tuple(r) for r in spellings.spelling_variants(docs).collect()] == [("colour", None, "colour", 4, 0, None)]
    assert spellings.spelling_variants(docs.limit(0)).count() == 0
