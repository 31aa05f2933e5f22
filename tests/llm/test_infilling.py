import hashlib
import random
import re

import pytest

from adlytics.llm import infilling


def brute(doc_id, text):
    """The whole output, from a list of all units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(h[i: i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return len(units), "plain", None, None, text
    if d % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _docs():
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "Bc", " ", "é", "\n", "<", "P", ">", "😀", "7", "İ"], k=rng.randint(0, 60))) for _ in range(300)]
    return [*enumerate(texts), (900, ""), (901, "x <M> y"), (902, "word " * 40_000), (903, "a" * 70_000), (904, "<" * 50)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("piece, length", [(1 << 15, 1 << 20), (3, 7)])
def test_outputs_and_restored_texts_are_exact(spark, monkeypatch, piece, length):
    docs = _docs() if piece > 3 else [d for d in _docs() if len(d[1]) < 200]
    expected = {i: brute(i, text) for i, text in docs}
    monkeypatch.setattr(infilling, "PIECE", piece)
    monkeypatch.setattr(infilling, "SLICE", length)
    # The small sizes hold in this process only, so the steps are run here as well.
    for i, text in docs:
        about, parts = infilling.arrange(i, text)
        pieces = [p for _, (p, _) in infilling._pieces([(i, 0, text)])]
        assert (*about, "".join(pieces)) == expected[i]
        assert "".join(t for _, t in sorted(infilling.original_order(pieces, about[1]), key=lambda p: p[0])) == text
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, form string")
    rows = {r.doc_id: tuple(r)[1:] for r in infilling.fill_in_middle_digests(frame).collect()}
    assert rows == {i: (*expected[i][:4], digest(expected[i][4]), digest(text)) for i, text in docs}
    assert {form for _, form, *_ in expected.values()} == {"plain", "psm", "spm"}


def test_texts_come_whole_or_in_parts(spark):
    docs = spark.createDataFrame(_docs(), "doc_id bigint, text string")
    expected = {i: brute(i, text) for i, text in _docs()}
    for limit in (1 << 24, 40_000):
        found = {}
        for r in sorted(infilling.fill_in_middle(docs, limit).collect(), key=lambda r: (r.doc_id, r.part)):
            found[r.doc_id] = (r.n, r.form, r.prefix_chars, r.middle_chars, (found[r.doc_id][4] if r.part else "") + r.text)
        assert found == expected


def test_odd_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "some text"), (3, "a b"), (3, "a b"), (3, "other"), (None, None)], "doc_id bigint, text string")
    rows = infilling.fill_in_middle_digests(docs).collect()
    assert sorted((r.doc_id or 0, r.restored_sha256) for r in rows) == sorted((i or 0, digest(t or "")) for i, t in docs.collect())
    assert infilling.fill_in_middle_digests(docs.limit(0)).count() == 0
