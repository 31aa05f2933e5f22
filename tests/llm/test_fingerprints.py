import numpy as np
import pytest

from adlytics.llm import fingerprints as f


@pytest.mark.parametrize("parts", ["1", "7"])
def test_every_document_meets_its_successor(spark, parts):
    texts = [(i * 3 % 101, f"{i} " + " ".join(f"w{i * j % 53}" for j in range(i))) for i in range(101)] + [(500, None), (None, "no id here"), (600, "")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        rows = {r.doc_id: r for r in f.fingerprint_documents(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    order = sorted(texts, key=lambda t: -1 if t[0] is None else t[0], reverse=True)
    assert len(rows) == len(texts)
    for (doc, text), (_, following) in zip(order, [*order[1:], order[0]]):
        text, following = text or "", following or ""
        assert rows[doc].edited == f.edited(text, following)
        assert rows[doc].near_next == f.likeness(*f.sketches([text, following]))


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 1)] * 3, "doc_id bigint, text string, part int")
    assert [r.near_next for r in f.fingerprint_documents(docs).collect()] == [1.0] * 3
    assert f.fingerprint_documents(docs.limit(0)).count() == 0


def test_estimates_and_merging():
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in rng.integers(0, 10**6, 30_000)]
    long, part, other = f.sketches([" ".join(words), " ".join(words[:6000]), " ".join(words[20_000:])])
    assert f.containment(part, long)[0] == 1 and abs(f.containment(part, long)[1] - 0.2) < 0.05
    assert f.likeness(part, other) == 0 and f.likeness(long, long) == 1
    assert abs(f.containment(f.merge(part, other), long)[1] - 16 / 30) < 0.06
    assert (f.read(f.written(long)) == long).all()
