from adlytics.llm.dialogues import dialogue_views

# Chat turns made up for this test.
TURNS = [
    (1, 0, "system", "Be kind.", 0), (1, 2, "Bo", "Hi <|end|> Al", 0), (1, 1, "Al", "Hello é", 0), (1, 3, "Al", None, 0), (1, 1500, "Cy", "late", 0),
    (2, 0, "system", "alone", 0), (None, None, None, "no names", 0), (None, None, None, "no names", 0),
]


def views(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, assistant int")
    return {(r.conv_id, r.part, r.assistant): r for r in dialogue_views(frame).collect()}


def test_each_participant_is_the_assistant_once(spark):
    found = views(spark, TURNS)
    assert set(found) == {(1, 0, name) for name in ("Al", "Bo", "Cy")} | {(None, 0, None)}
    own = found[1, 0, "Al"]
    assert own.text == (
        "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHello é<|end|>\n<|user Bo|>\nHi < |end|> Al<|end|>\n<|assistant|>\n<|end|>\n<|user Cy|>\nlate<|end|>\n"
    )
    assert [own.text[m.start: m.end] for m in own.masks] == ["Hello é<|end|>", "<|end|>"]
    assert found[None, 0, None].n_turns == 2


def brute(rows, name):
    """A dialogue's parts as one participant sees them, with the assistant's texts."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3]))
    first = [r for r in rows[:1000] if r[2] == "system"]
    for at in range(0, len(rows), 1000):
        part = (first if at else []) + rows[at: at + 1000]
        heads = ["<|assistant|>" if r[2] == name else "<|system|>" if r[2] == "system" else f"<|user {r[2]}|>" if r[2] else "<|user|>" for r in part]
        yield "".join(f"{h}\n{r[3]}<|end|>\n" for h, r in zip(heads, part)), [f"{r[3]}<|end|>" for r in part if r[2] == name]


def test_long_dialogues_keep_all_turns_and_their_instructions(spark):
    rows = [(7, i or None, ("system", "Al", None, "unknown")[min(i, 3) if i < 4 else i % 3 + 1], f"t{i}", 0) for i in range(2500)]
    rows += [(7, None, "Al", f"no turn {i}", 0) for i in range(700)]
    found = views(spark, rows)
    for name in ("Al", None, "unknown"):
        expected = dict(enumerate(brute(rows, name)))
        assert {p: (r.text, [r.text[m.start: m.end] for m in r.masks]) for (_, p, n), r in found.items() if n == name} == expected
    assert len(found) == 12


def test_no_rows(spark):
    assert views(spark, []) == {}
