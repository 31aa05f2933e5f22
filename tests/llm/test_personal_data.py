import random
import re

from adlytics.llm import personal_data as p

# All identifiers here are made up for the tests.
CARD = "4111 1111-11111111"


def plain(text):
    """The known forms as plain patterns."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"[^0-9]", "", m.group())
        if 16 <= len(digits) <= 19 and p.luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"[^0-9]", "", m.group())) <= 15]


def test_same_spans_as_the_plain_patterns():
    rng = random.Random(4)
    bits = ["a", "é", "@", ".", "-", " ", "1", "25", "00255", "+1", "(98) ", "a@b.c", "1.2.3.4", CARD, "\n", "%", "x.y@"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        assert p.known(text) == plain(text), text
    assert p.known("1" * 200_000 + "a" * 200_000) == []


def test_patterns_find_identifiers_of_other_forms(spark):
    docs = [(i, f"Some text {i} here. Call me: +1 (555) 010-{1000 + i} today") for i in range(30)]
    docs += [(100, "Call me: 555 010 9999 today"), (101, "It took 555 010 9999 steps"), (102, None), (None, ""), (103, "mail x@y.org 10.0.0.1 and " + CARD)]
    frame = spark.createDataFrame([(*d, 1) for d in [*docs, docs[-1]]], "doc_id bigint, text string, base int")
    rows = p.find_personal_data(frame).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows}
    assert len(rows) == len(docs) + 1
    assert spans[100] == [("phone", 9, 21)] and spans[101] == [] and spans[102] == []
    assert spans[103] == p.known(docs[-1][1]) and len(spans[103]) == 3
    assert p.find_personal_data(frame.limit(0)).count() == 0


def test_documents_report_their_known_forms(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in p.personal_data_job(spark, small).collect():
        base = plain(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == k for kind, _, _ in base) for k in p.KINDS]
        assert {":".join(map(str, span)) for span in base} <= set(row.spans.split(","))


def test_three_seeds_are_enough_in_a_large_corpus_and_context_may_be_far_or_long(spark):
    long = "w" * 300
    docs = [(i, " ".join(f"n +1555{i * 1000 + j:07d}" for j in range(1000))) for i in range(140)]
    docs += [(1000 + i, f"reach us: +1 555 010 {i}000 or {long} +1 555 011 {i}000 end") for i in range(3)]
    docs += [(2000, "reach us:" + " " * 300 + "555 010 9999"), (2001, f"or {long} 555 010 9998")]
    rows = p.find_personal_data(spark.createDataFrame(docs, "doc_id bigint, text string")).where("doc_id >= 2000").collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows} == {2000: [("phone", 309, 321)], 2001: [("phone", 304, 316)]}


def test_many_identifiers_in_one_long_word_take_linear_time():
    text = "1234567x" * 100_000
    assert len(p.patterns(text, list(range(0, len(text), 8)))) == 100_000
