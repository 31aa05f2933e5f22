import random

from adlytics.llm.lines import drop_repeated_lines


def brute(docs, percent, min_words):
    seen, result = [], {}
    for doc, text in sorted(docs):
        kept = []
        for line in (text or "").split("\n"):
            words = {w for w in line.split(" ") if w}
            if len(words) >= min_words:
                matched = any(100 * len(words & s) >= percent * len(words | s) for s in seen)
                seen.append(words)
                if matched:
                    continue
            kept.append(line)
        result[doc] = "\n".join(kept)
    return result


def test_removes_what_comparing_all_lines_removes(spark):
    rng = random.Random(6)
    bases = [[f"w{rng.randint(0, 60)}" for _ in range(rng.randint(1, 30))] for _ in range(40)]
    docs = []
    for i in range(120):
        lines = []
        for _ in range(rng.randint(0, 5)):
            words = list(rng.choice(bases))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"é{rng.randint(0, 60)}"
            lines.append(" ".join(words))
        docs.append((i, "\n".join(lines)))
    frame = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id bigint, text string, words string")
    rows = drop_repeated_lines(frame).collect()
    assert {r.doc_id: r.text for r in rows} == brute(docs, 80, 1)
    assert all(r.words == "kept" for r in rows)


def test_long_lines_about_as_similar_as_needed(spark):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(90)]
    docs = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(90), rng.randint(3, 9)):
            words[at] = f"v{rng.randint(0, 300)}"
        docs.append((i, " ".join(words[: rng.randint(80, 90)])))
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()}
    assert found == brute(docs, 80, 1)
    assert 1 < sum(text != "" for text in found.values()) < 150


def test_odd_rows_and_no_rows(spark):
    line = "one two three four five six"
    docs = spark.createDataFrame([(1, None), (2, ""), (3, line), (3, line), (4, f"{line}\n{line}\n\nend"), (5, "x " * 50_000)], "doc_id bigint, text string")
    found = sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect() if r.text is not None)
    assert found == [(2, ""), (3, line), (3, line), (4, "\nend"), (5, "x " * 50_000)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_and_lines_of_few_different_words_are_removed_too(spark):
    docs = spark.createDataFrame([(1, "Share\n\nla la la la la la"), (2, "Share\n\nnew\nla la la la la la"), (3, "Share")], "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {1: "Share\n\nla la la la la la", 2: "\nnew", 3: ""}


def test_document_of_very_many_short_lines(spark):
    lines = [f"line {i} of a list" for i in range(0, 200_000, 2)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(["new one"] + lines))], "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs, percent=100).collect()}
    assert found == {1: "\n".join(lines), 2: "new one"}
