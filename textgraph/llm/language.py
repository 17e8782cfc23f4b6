"""Language identification by words, backing off to ever shorter character n-grams.

A word seen in training scores by its log frequency in each language. A word that was not
seen scores by its longest character n-grams that were: all of length 5, else 4, down to
single letters. A text belongs to the language with the highest mean over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.llm.batches import texts_of
from textgraph.session import checkpoint_dir

#: Characters in the longest n-grams; words are read with a space at either end.
LONGEST = 5

#: Texts of each language that training reads, or all if it has fewer; every word in them is learned.
TRAINING_TEXTS = 1_000

#: Unseen words whose scores a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


@dataclass
class LanguageModel:
    """Log10 frequencies per language for known words and n-grams; rows follow ``rows``."""

    languages: list[str]
    rows: dict[str, int]  # words as they are, n-grams after a tab
    table: np.ndarray
    unseen: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def _back_off(self, word: str) -> np.ndarray:
        padded = f" {word} "
        for n in range(min(LONGEST, len(padded)), 0, -1):
            grams = (self.rows.get("\t" + padded[i:i + n]) for i in range(len(padded) - n + 1))
            known = [g for g in grams if g is not None]
            if known:
                return self.table[known].mean(0)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood per word."""
        words = words_of(text)
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        rows = list(map(self.rows.get, words))
        total = self.table[[r for r in rows if r is not None]].sum(0, dtype=np.float64)
        for word, row in zip(words, rows):
            if row is None:
                score = self.unseen.get(word)
                if score is None:
                    if len(self.unseen) >= REMEMBERED_WORDS:
                        self.unseen.clear()
                    score = self._back_off(word)
                    if len(word) <= 40:
                        self.unseen[word] = score
                total += score
        mean = total / len(words)
        best = int(mean.argmax())  # ties go to the first in alphabetical order
        return self.languages[best], float(1 / (10 ** (mean - mean[best])).sum())


def train_languages(docs: DataFrame, texts: int = TRAINING_TEXTS, lang_col: str = "lang", id_col: str = "doc_id",
                    text_col: str = "text") -> LanguageModel:
    """Count the words of about ``texts`` rows of each language in ``docs``, picked by a hash of the id.

    Null texts and rows without a language add nothing; without any words, the model knows
    no language and answers "und" for every text. Repeated rows count each.
    """
    named = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).cast("string").alias("id")).where("lang is not null")
    share = named.groupBy("lang").agg((F.lit(texts) / F.count(F.lit(1))).alias("share"))  # one row for each language
    drawn = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1 << 53)) < F.col("share") * (1 << 53)
    rows = named.join(F.broadcast(share), "lang").where(drawn & F.col("text").isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.setdefault(lang, Counter()).update(words_of(text))
            for lang, words in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.string()),
                     pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])

    checkpoint_dir(docs.sparkSession)
    words = (rows.select("lang", "text").mapInArrow(count, "lang string, word string, n bigint")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint())
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    grams = []
    for n in range(1, LONGEST + 1):
        places = F.sequence(F.lit(1), F.length(padded) - (n - 1))
        grams.append(F.when(F.length(padded) >= n, F.transform(places, lambda i, n=n: padded.substr(i, F.lit(n)))))
    counted = words.select("lang", "n", F.explode(F.flatten(F.array_compact(F.array(*grams)))).alias("gram")) \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    gram_totals = counted.groupBy("lang", F.length("gram").alias("size")).agg(F.sum("n").alias("total"))
    share = F.log10(F.col("n") / F.col("total")).cast("float").alias("score")
    known = (words.join(F.broadcast(totals), "lang").select("lang", F.col("word").alias("entry"), share)
             .unionByName(counted.withColumn("size", F.length("gram")).join(F.broadcast(gram_totals), ["lang", "size"])
                          .select("lang", F.concat(F.lit("\t"), F.col("gram")).alias("entry"), share)))
    found = known.toArrow()  # the vocabulary of the texts picked
    languages = sorted(set(found["lang"].to_pylist()))
    entries = found["entry"].to_pylist()
    table_rows = {entry: i for i, entry in enumerate(dict.fromkeys(entries))}
    # A language without an entry scores a little below the rarest known one.
    table = np.full((len(table_rows), len(languages)), min(found["score"].to_numpy(), default=0) - 1, np.float32)
    if languages:
        of_language = {lang: i for i, lang in enumerate(languages)}
        table[[table_rows[e] for e in entries], [of_language[x] for x in found["lang"].to_pylist()]] = found["score"].to_numpy()
    return LanguageModel(languages, table_rows, table)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; "und" and 0 for null texts and those without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
