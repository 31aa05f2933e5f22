import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlytics.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(PATH)


def odd_texts() -> list[str]:
    rng = random.Random(3)
    letters = "aaaabcdeéßж中 \n\t\r\x1c\x85 ​'’0123½!?.,<|>\U0001f600́ⅷ"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(1500)]
    syllables = ["the", "er", "ing", "tion", "an", "Th", "ed", "on", "oi", "ê", "ment", " ", " ", "\n", "s", "'s"]
    made += ["".join(rng.choices(syllables, k=rng.randint(1, 80))) for _ in range(1500)]
    return [*made, "", " ", "a" * 5000, "ab" * 3000, " " * 300, "x<|endoftext|> y<|endoftext|><|endoftext|>"]


def test_same_ids_and_texts_as_the_library(library):
    texts = odd_texts()
    own = bpe.coder(bpe.read_tokenizer(PATH))
    table = bpe.token_table(bpe.read_tokenizer(PATH))
    for text, ids in zip(texts, own.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert bpe.decode_ids(table, ids) == library.decode(expected, skip_special_tokens=False)


def test_pairs_are_compatible_exactly_if_merging_keeps_them():
    own = bpe.coder(bpe.read_tokenizer(PATH))
    rng = np.random.default_rng(1)
    short = np.array([i for token, i in own.known.items() if len(token) <= 4])
    left, right = rng.choice(short, 20_000), rng.choice(short, 20_000)
    merged = [own.merge(own.bytes_of[a] + own.bytes_of[b]) == [a, b] for a, b in zip(left.tolist(), right.tolist())]
    assert own.compatible(left, right).tolist() == merged


def test_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "", "b"), (2, "the end", None)], "doc_id bigint, text string, n_tokens string")
    tokenizer = bpe.read_tokenizer(PATH)
    rows = bpe.encode_documents(docs, tokenizer).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 2)]
    assert bpe.encode_documents(docs.limit(0), tokenizer).count() == 0
