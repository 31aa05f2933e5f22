import random

from adlytics.llm import contamination as c


def brute(words, items, window):
    marked, names = set(), set()
    for name, item in items:
        size = min(window, len(item))
        windows = {tuple(item[i: i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i: i + size]) in windows:
                marked |= set(range(i, i + size))
                names.add(name)
    return marked, names


def test_marks_what_a_search_for_every_window_marks():
    rng = random.Random(5)
    for _ in range(1500):
        letters = [b"a", b"b", b"c", b"d"][: rng.randint(1, 4)]
        items = [(str(k), rng.choices(letters, k=rng.randint(0, 9))) for k in range(rng.randint(1, 5))]
        words = rng.choices([*letters, b"x"], k=rng.randint(0, 25))
        window = rng.randint(1, 6)
        runs, names = c.Automaton(items, window).matches(words)
        marked, expected = brute(words, items, window)
        assert {i for a, b in runs for i in range(a, b)} == marked
        assert names == expected
        assert all(x[1] < y[0] for x, y in zip(runs, runs[1:]))


def test_documents_of_every_kind(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame(
        [(1, f"Start. {item.upper()}! End", "x"), (2, None, "x"), (3, "", None), (4, "short item", "y"), (4, "short item", "y"), (None, "clean words " * 30, "z"),
         (5, "clean words " * 200 + item + " é rest", "z")],
        "doc_id bigint, text string, match string",
    )
    benchmark = spark.createDataFrame([(7, item), (8, "Short, item"), (9, None), (None, "clean words"), (10, " - ")], "item_id bigint, text string")
    found = {(r.doc_id, r.match.n_words, r.match.n_hit, tuple(r.match["items"])) for r in c.find_benchmark_text(docs, benchmark).collect()}
    expected = {(1, 16, 14, ("7",)), (2, 0, 0, ()), (3, 0, 0, ()), (4, 2, 2, ("8",)), (None, 60, 0, ()), (5, 416, 14, ("7",))}
    assert found == expected
    monkeypatch.setattr(c, "AUTOMATON_WORDS", 3)  # one pass for each item
    assert {(r.doc_id, r.match.n_words, r.match.n_hit, tuple(r.match["items"])) for r in c.find_benchmark_text(docs, benchmark).collect()} == expected
    kept = c.remove_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {2: None, 3: "", None: "clean words " * 30, 5: "clean words " * 200 + " é rest"}
    assert c.find_benchmark_text(docs, benchmark.limit(0)).where("match.n_hit > 0").count() == 0


def test_a_column_named_match_is_kept(spark):
    docs = spark.createDataFrame([(1, "some words", "own value")], "doc_id bigint, text string, match string")
    benchmark = spark.createDataFrame([("a", "other words of a test item")], "item_id string, text string")
    assert [tuple(r) for r in c.remove_benchmark_text(docs, benchmark).collect()] == [(1, "some words", "own value")]
