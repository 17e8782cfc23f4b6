"""The whole corpus pipeline on a few made-up documents, personal data included."""

from __future__ import annotations

import pytest

import corpus_pipeline
from textgraph.llm import bpe
from textgraph.llm.queries import rank_file
from tests.llm.test_texts import prose

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score INT"


def write_tables(spark, folder: str, documents, labels, benchmark) -> None:
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def tokens(spark) -> bpe.Encoder:
    return bpe.Encoder(bpe.read_ranks(spark, rank_file()))


def test_every_stage_takes_effect(spark, tmp_path, tokens):
    good = {i: prose(i, 90) for i in range(300)}
    passage = prose(5_000, 30)
    texts = {**good, 10: good[11], 20: f"{good[20]} {passage} {prose(7, 30)}", 30: f"{good[30]} mail me@home.org now"}
    bad = {1_000 + i: prose(i + 700, 90).upper().replace(" ", "!! ") for i in range(100)}
    rows = [(i, text, None, "s", None, 5) for i, text in {**texts, **bad}.items()] + [(40, texts[40], "xx", None, 1, None)]
    write_tables(spark, str(tmp_path), rows, [(i, 1, None) for i in good if i % 2] + [(None, 1, 0), (1_000, None, 0)], [(1, passage), (2, None)])
    found = sorted((r.doc_id, r.token_ids, bytes(r.decoded).decode()) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    kept = {i: text for i, text in texts.items() if i not in (11, 20)}
    kept[30] = f"{good[30]} mail <EMAIL> now"
    assert found == [(i, tokens.encode([text])[0].tolist(), text) for i, text in sorted(kept.items())]


def test_null_texts_and_no_documents(spark, tmp_path):
    odd = [(1, None, None, None, None, 1), (1, None, None, None, None, 1), (2, "", "en", "s", 0, 1), (None, "one two", "en", "s", 7, 1)]
    write_tables(spark, str(tmp_path / "odd"), odd, [], [])
    found = corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()
    assert sorted(bytes(r.decoded) for r in found) == [b"", b"one two"]  # without marks nothing is rejected
    write_tables(spark, str(tmp_path / "none"), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
