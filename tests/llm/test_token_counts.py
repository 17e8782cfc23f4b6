"""Token counts against the tokenizer's own, on made-up texts."""

from __future__ import annotations

import random

import pytest

from textgraph.llm import queries, token_counts


@pytest.fixture(scope="module")
def model(spark) -> bytes:
    return token_counts.read_model(spark, queries.piece_model())


def test_parts_add_up_to_the_whole(model, monkeypatch):
    monkeypatch.setattr(token_counts, "PART", 50)
    monkeypatch.setattr(token_counts, "GROUP", 200)
    counter, pick = token_counts.Counter(model), random.Random(1)
    pieces = [*"ab cé  \n\t▁.,ß漢字\0", "the", " and", "ing ", " tion", "<s>", "</s>", "́", "e ▁", "x" * 90]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 400))) for _ in range(1_500)]
    assert max(len(list(counter.parts(text))) for text in texts) > 5
    assert counter.count(texts) == [len(ids) for ids in counter.processor.encode(texts)]
    assert counter.count([]) == []


def test_counts_of_odd_rows(spark, model):
    long = "and so on " * 60_000 + "x" * 100_000
    texts = [None, "", "one two", "one two", "<s> one", long, " "]
    docs = spark.createDataFrame([(i // 2, t, "n") for i, t in enumerate(texts)], "doc_id INT, text STRING, n_tokens STRING")
    encode = token_counts.Counter(model).processor.encode
    expected = [(i // 2, len((t or "").encode()), len(encode(t or "")), len(encode(t or "")) > 3) for i, t in enumerate(texts)]
    assert sorted(map(tuple, token_counts.count_tokens(docs, model, 3).collect())) == sorted(expected)
    assert token_counts.count_tokens(docs.limit(0), model, 3).count() == 0
