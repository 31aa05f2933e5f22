import random

from adlytics.llm.repeats import drop_repeats


def brute(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, bytes]]:
    seen, result = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i: i + 100] in seen:
                gone[i: i + 100] = [True] * 100
            seen.add(raw[i: i + 100])
        result[doc] = sum(gone), bytes(b for b, g in zip(raw, gone) if not g)
    return result


def test_removes_what_a_search_for_every_string_removes(spark):
    rng = random.Random(9)
    words = ["é", "the", "ing", "on", "a", "\n", "ß"]
    passages = ["".join(rng.choices(words, k=rng.randint(20, 150))) for _ in range(8)]
    docs = [(i, "".join(rng.choice(passages)[rng.randint(0, 30):] if rng.random() < 0.6 else "".join(rng.choices(words, k=40)) for _ in range(4))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "ha" * 400), (203, "x" * 99), (204, "x" * 99), (205, "x" * 100), (206, "x" * 101), (207, docs[3][1])]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    rows = {r.doc_id: (sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in drop_repeats(frame).collect()}
    assert rows == brute(docs)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "one two three four five six seven eight nine ten " * 3
    docs = spark.createDataFrame([(1, text, 1), (1, text, 2), (None, text + "more", 3)], "doc_id bigint, text string, removed int")
    rows = drop_repeats(docs).collect()
    assert len(rows) == 3
    assert drop_repeats(docs.limit(0)).count() == 0
