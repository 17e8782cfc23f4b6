"""Spelling variants against a brute-force version, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from textgraph.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [o for o in counts if len(w) >= 4 and len(o) >= 4 and one_edit(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: o if o and counts[o] >= ratio * counts[w] else None for w, o in best.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def groups(spark, counts: dict[str, int], ratio: int) -> set[tuple]:
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word STRING, n BIGINT, near STRING")
    found = spelling.group_variants(rows, ratio).collect()
    assert len(found) == len(counts)
    return set(map(tuple, found))


def test_groups_equal_brute_force(spark):
    pick = random.Random(3)
    for letters, lengths in (("ab", (4, 9)), ("abcdé", (3, 7)), ("aàbcdefgß𝒳", (5, 8))):
        words = {"".join(pick.choices(letters, k=pick.randint(*lengths))) for _ in range(700)}
        words |= {w[:i] + w[i + 1:] for w in list(words)[:100] for i in [pick.randrange(len(w))]}
        counts = {w: int(2 ** pick.uniform(0, 20)) for w in words}
        assert groups(spark, counts, 10) == plain_groups(counts, 10)


def test_forms_are_followed_to_the_last(spark):
    words = ["a" * i + "bcdef" for i in range(1, 14)]
    counts = {word: 2 ** i for i, word in enumerate(words)}
    assert groups(spark, counts, 2) == plain_groups(counts, 2)
    assert {root for _, _, root, *_ in groups(spark, counts, 2)} == {words[-1]}


def test_pivots_share_no_letter_and_are_rarest():
    pick = random.Random(5)
    for _ in range(500):
        grams = [(pick.randrange(9), "xy", at) for at in pick.sample(range(12), pick.randint(3, 6))]
        first, second = spelling.pivots(grams)
        cost = {at: count for count, _, at in grams}
        assert second - first >= 2
        assert cost[first] + cost[second] == min(cost[a] + cost[b] for a in cost for b in cost if b - a >= 2)


def test_words_of_texts(spark):
    texts = ["Straße straße, STRASSE; l'été d'Été", "x" * 100_000 + " été", None, "", "123 ÷×", "été"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id INT, text STRING, word STRING")
    found = {r.word: r.n for r in spelling.count_words(docs, 1, 1).collect()}
    assert found == Counter(["straße", "straße", "strasse", "l", "été", "d", "Été", "x" * 100_000, "été", "÷×", "été"])
    assert {r.word for r in spelling.count_words(docs, 3, 2).collect()} == {"straße", "été"}


def test_no_words_and_null_words(spark):
    none = spark.createDataFrame([], "word STRING, n BIGINT")
    assert spelling.group_variants(none).count() == 0
    odd = spark.createDataFrame([(None, 3), ("ab", 30), ("abc", 3)], "word STRING, n BIGINT")
    assert sorted(map(tuple, spelling.group_variants(odd).collect())) == [("ab", None, "ab", 30, 0, None), ("abc", None, "abc", 3, 0, None)]
