"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import re
import textwrap
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from textgraph.llm import bpe, decontaminate, language, licences, pii, quality, simhash
from textgraph.llm.batches import held_out

ODD = [(1, None), (2, ""), (3, " \n\t"), (3, " \n\t"), (None, "one"), (4, "x" * 30_000), (5, "Ünï çødé 中文 😀 ½")]
#: An extra column that has the name of one of the operators' own.
SCHEMA = "doc_id BIGINT, text STRING, score INT, spans STRING, bits STRING"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, 7, "s", "b") for i, t in rows], SCHEMA)


def prose(seed: int, words: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def ranks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def test_tokens_equal_the_public_encoder_and_decode_back(spark, ranks):
    pick = random.Random(5)
    signs = "ab  \n\t\r\x1c\x85\xa0\u3000'sTé中😀½²1.,-_"
    rows = ODD + [(i, "".join(pick.choices(signs, k=pick.randint(0, 30)))) for i in range(10, 600)]
    rows += [(700, "ab" * 3_000), (701, " " * 500 + "x"), (702, "it's  we'll")]
    public = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = bpe.decode_tokens(bpe.encode_texts(docs_of(spark, rows), ranks), ranks).collect()
    expected = sorted((str(i), public.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)
    assert sorted((str(r.doc_id), r.token_ids, bytes(r.decoded)) for r in found) == expected
    assert bpe.encode_texts(docs_of(spark, []), ranks).count() == 0


def test_texts_longer_than_a_group_are_encoded_whole(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "GROUP_CHARACTERS", 100)
    text = " " + prose(8, 300) + "  \n " + "x" * 300 + " 's " + prose(9, 20)
    parts = list(bpe.parts_of(text))
    assert "".join(parts) == text and len(parts) > 10
    encoder, decoder = bpe.Encoder(ranks), bpe.Decoder(ranks)
    whole = encoder.encode([text])[0]
    assert np.concatenate([encoder.encode([part])[0] for part in parts]).tolist() == whole.tolist()
    assert decoder.decode(whole) == text.encode()
    with pytest.raises(ValueError):
        decoder.decode(np.array([len(ranks) + 5]))


def test_encoding_can_decode_in_the_same_pass(spark, ranks):
    rows = ODD + [(9, prose(3, 30))]
    found = bpe.encode_texts(docs_of(spark, rows), ranks, decoded=True).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in found) == sorted((str(i), (t or "").encode()) for i, t in rows)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Fixed-format personal data by its patterns, written out plainly."""
    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: "".join(filter(str.isdigit, m.group()))
    formats = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
               ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.group().split("."))),
               ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
               ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, keeps in formats for m in re.finditer(pattern, text) if keeps(m)]


def test_fixed_formats_equal_their_patterns():
    pick = random.Random(11)
    pieces = [*"a@.-+ ()0123456789é", "a.b@c.d", "10.0.0.255", "+49 (30) 1234-567", "4111 1111 1111 1111", "..", "@x", "1-2"]
    for _ in range(20_000):
        text = "".join(pick.choices(pieces, k=pick.randint(0, 25)))
        assert pii.fixed_spans(text) == plain_spans(text), text


def test_words_before_a_seed_are_read_whole():
    for word in ("x" * 10, "x" * 500):
        text = f"{'y ' * 300}a {word} mail: a@b.org"
        assert pii._pair_before(text, text.index("a@b")) == f"{word} mail:"
    assert pii._pair_before("mail: a@b.org", 6) is None
    assert pii._pair_before("to mail:a@b.org", 8) is None


def test_covered_stretches_equal_plain_comparison():
    pick = random.Random(2)
    for _ in range(300):
        spans = [("ip", a, a + pick.randint(1, 9)) for a in pick.sample(range(60), pick.randint(0, 6))]
        covered = pii.Covered(spans)
        for start in range(70):
            end = start + pick.randint(1, 5)
            assert covered.meets(start, end) == any(a < end and start < b for _, a, b in spans)


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(3)
    base = prose(1, 400).split()
    rows = list(ODD)
    for i in range(100, 220):  # near copies of one text, each with a few words changed
        words = list(base)
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(i, prose(i)) for i in range(300, 380)] + [(299, prose(300)), (50, "A b"), (51, "a  B")]
    marks = [simhash.fingerprint(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(marks):
        for j, b in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    found = simhash.near_duplicates(docs_of(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == \
        sorted((str(i), f"{m:016x}", smallest[g]) for (i, _), m, g in zip(rows, marks, group))
    kept = simhash.drop_near_duplicates(docs_of(spark, rows))
    assert kept.count() == len(set(group)) and kept.columns == ["doc_id", "text", "score", "spans", "bits"]
    assert simhash.near_duplicates(docs_of(spark, [])).count() == 0


@pytest.mark.parametrize("rows", [1_000, 10 ** 7, 10 ** 11])
def test_every_allocation_finds_all_close_pairs(rows):
    both = np.full((64, 64), rows / 4) + np.eye(64) * rows / 4
    masks = simhash._masks(simhash.allocate(rows, both, 3))
    pick = random.Random(rows)
    for _ in range(2_000):
        a = pick.getrandbits(64)
        b = a ^ sum(1 << bit for bit in pick.sample(range(64), 3))
        assert any(a & mask == b & mask for mask in masks)


def test_pairs_that_differ_in_the_highest_bit_are_linked():
    pick = random.Random(9)
    for others in [1, 2] * 500:
        a = pick.getrandbits(64)
        b = a ^ (1 << 63) ^ sum(1 << bit for bit in pick.sample(range(63), others))
        pair = np.array([a, b], np.uint64).view(np.int64)
        assert simhash.link_group(pair, 3) == [tuple(pair)] and simhash.link_group(pair, others) == []


def test_passages_within_the_edit_budget_are_found(spark):
    passages = [(i, prose(1_000 + i, 40)) for i in range(20)]
    pick = random.Random(8)
    rows = list(ODD)
    for i, passage in passages:
        text = list(passage)
        for _ in range(int(len(passage) * decontaminate.EDIT_SHARE)):
            text[pick.randrange(len(text))] = "z"
        rows.append((100 + i, prose(i) + "\n" + "".join(text).upper() + ", " + prose(i + 50)))
        rows.append((200 + i, prose(i + 500, 200)))
    benchmark = spark.createDataFrame([*passages, (90, None), (91, ""), (92, "short")], "item_id BIGINT, text STRING")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs_of(spark, rows), benchmark).collect()}
    assert found == {(100 + i, i) for i, _ in passages}
    assert decontaminate.drop_contaminated(docs_of(spark, rows), benchmark).count() == len(rows) - len(passages)
    assert decontaminate.find_passages(docs_of(spark, rows), benchmark.limit(0)).count() == 0


def test_fixed_formats():
    text = "@a.b x@y.org@z.com +1 (555) 010-2000, 1.2.3.4.5.6.7.8, 999.1.1.1, 4111 1111-1111 1111, 4111111111111112"
    found = [(kind, text[start:end]) for kind, start, end in pii.fixed_spans(text)]
    assert found == [("email", "x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"),
                     ("phone", "+1 (555) 010-2000")]


def test_word_pairs_reveal_unlisted_formats(spark):
    rows = ODD + [(100 + i, f"Please call me at +1 (555) 010-{1000 + i} of course") for i in range(20)]
    rows += [(200, "now call me at 555-010-7788x, ok"), (201, "the 555-010-7788x alone")]
    docs = docs_of(spark, rows)
    patterns = pii.learn_patterns(docs)
    assert patterns == {"me at": "phone"}
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.fixed) for s in r.spans] for r in pii.find_personal_data(docs, patterns).collect()}
    assert spans[200] == [("phone", 15, 28, False)] and spans[201] == [] and spans[100][0][3]
    hidden = {r.doc_id: r.text for r in pii.redact_personal_data(docs, patterns).collect()}
    assert hidden[200] == "now call me at <PHONE>, ok" and hidden[1] is None and hidden[4] == "x" * 30_000
    assert pii.learn_patterns(docs_of(spark, [])) == {}


def plain_edits(passage: bytes, text: bytes) -> int:
    """Fewest edits that turn ``passage`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edited_passages_equal_full_alignment(spark):
    pick = random.Random(21)
    passages = [prose(900 + i, 40)[:size] for i, size in enumerate([*range(9, 36), 60, 90, 120, 200] * 2)]
    rows = []
    for i, passage in enumerate(passages):
        text = list(passage)
        for _ in range(pick.randint(0, 1 + len(passage) // 14)):
            at = pick.randrange(len(text))
            text[at:at + 1] = pick.choice([[], ["z"], [text[at], "y"]])
        rows.append((i, f"{prose(i, 9)} {''.join(text)} {prose(i + 50, 9)}"))
    benchmark = spark.createDataFrame([*enumerate(passages), (70, passages[-1]), (71, None)], "item_id INT, text STRING")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_passages(docs_of(spark, rows), benchmark).collect()}
    expected = {}
    for i, text in rows:
        for item, passage in [*enumerate(passages), (70, passages[-1])]:
            known = decontaminate.normalise(passage)
            if len(known) >= decontaminate.Q:
                edits = plain_edits(known, decontaminate.normalise(text))
                if edits <= decontaminate.edit_budget(len(known)):
                    expected[i, item] = edits
    assert len(expected) > 30 and found == expected
    assert decontaminate.find_passages(docs_of(spark, []), benchmark).count() == 0


def test_rare_word_pairs_count_in_large_corpora(spark):
    rows = [(i, f"write to u{i}@mail.org") for i in range(7_000)]
    rows += [(8_000 + i, f"Ring Zoë +1 (555) 010-{2000 + i}") for i in range(5)]
    rows += [(9_000 + i, f"only four +1 (555) 010-{3000 + i}") for i in range(4)]
    assert pii.learn_patterns(docs_of(spark, rows)) == {"write to": "email", "ring zoë": "phone"}


def test_words_are_encoded_once_in_a_task(monkeypatch):
    encoder = bpe.Encoder({bytes([b]): b for b in range(256)} | {b"th": 256, b"the": 257, b" the": 258})
    texts = [prose(i, 60) + f" the{i}, the.\n" for i in range(8)]
    alone = [encoder.encode([text])[0].tolist() for text in texts]
    given, real = [], encoder.encode_pieces

    def record(pieces):
        given.extend(pieces := list(pieces))
        return real(pieces)

    monkeypatch.setattr(encoder, "encode_pieces", record)
    memory = bpe.Memory()
    assert [encoder.encode([text], memory)[0].tolist() for text in texts] == alone
    assert len(given) == len(set(given))
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 50)  # so that the memory is emptied on the way
    assert [encoder.encode([text], memory)[0].tolist() for text in texts * 2] == alone * 2
    assert len(memory.words.numbers) <= 50 + 2 * 62


def test_pairs_before_ordinary_words_are_dropped_early(spark, monkeypatch):
    candidates = []
    build = pii.PairFilter.__init__

    def record(self, pairs):
        candidates.extend(r.pattern for r in pairs.collect())
        build(self, pairs)

    monkeypatch.setattr(pii.PairFilter, "__init__", record)
    # The addresses are made up for the test.
    rows = [(i, f"write to u{i}@mail.org or see the u{i}@mail.org and not to u{i}@mail.org") for i in range(18)]
    rows += [(100 + i, f"write to {word} and see the {word}") for i, word in enumerate(["us", "me"])]
    rows += [(200 + i, f"see the {word} and see the {word}s") for i, word in enumerate(["cat", "dog", "sun"])]
    rows += [(300 + i, f"and not to 55-{i}x, not to {word}") for i, word in enumerate(["be", "go", "do"])]
    assert pii.learn_patterns(docs_of(spark, rows).coalesce(1)) == {"write to": "email"}  # 18 of 20 are identifiers
    assert candidates == ["write to"]


def test_evidence_grows_with_the_identifiers():
    texts = [f"see the u{i}@mail.org" for i in range(6)] + [f"see the {word}" for word in prose(3, 500).split()]
    seen = pii.first_evidence(texts)
    assert sorted(kind for _, _, kind in seen) == ["seed"] * 6 + ["word"] * 6


def test_languages_of_held_out_texts(spark):
    words = {"aa": "lo mi ra su tevo", "bb": "krz plo shtu vren gro"}
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=12)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    model = language.train_languages(docs.where(~held_out("doc_id")))
    assert {(r.doc_id, r.lang_pred) for r in language.predict_languages(docs, model).collect()} == {(i, lang) for i, _, lang in rows}
    assert model.predict("mira sura")[0] == "aa" and model.predict("vrenkrz")[0] == "bb"  # unseen words
    found = {str(r.doc_id): r.lang_pred for r in language.predict_languages(docs_of(spark, ODD), model).collect()}
    assert found["1"] == found["2"] == found["3"] == "und"
    assert language.train_languages(docs.limit(0)).predict("lo mi") == ("und", 0.0)


def test_rare_words_are_learned_at_any_size(spark):
    common = [(i, "lo mi ra su " * 5_000, "aa") for i in range(10)] + [(20 + i, "krz plo " * 5_000, "bb") for i in range(10)]
    docs = spark.createDataFrame([*common, (50, "krzumi", "aa")], "doc_id BIGINT, text STRING, lang STRING")
    assert language.train_languages(docs).predict("krzumi")[0] == "aa"
    few = language.train_languages(docs, texts=3)
    assert few.languages == ["aa", "bb"] and few.predict("lo mi")[0] == "aa"
    assert language.predict_languages(docs.limit(0), few).count() == 0


def test_quality_without_marked_bad_texts(spark):
    rows = [(i, prose(i) if i % 3 else prose(i).upper().replace(" ", "!! ")) for i in range(1_500)]
    marks = spark.createDataFrame([(i, 1) for i in range(1_500) if i % 3 and i % 2], "doc_id BIGINT, quality INT")
    docs = docs_of(spark, rows)
    model = quality.train_quality(docs, marks)
    unseen = quality.score_quality(docs, model).where(held_out("doc_id")).collect()
    assert np.mean([(r.score >= quality.ACCEPTED_FROM) == (r.doc_id % 3 > 0) for r in unseen]) > 0.95
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_prior_is_estimated_from_positives_and_unlabelled():
    rng = np.random.default_rng(1)
    for share in (0.2, 0.5, 0.9):
        good, mixed = rng.normal(2, 1, (4_000, 3)), rng.normal(2, 1, (4_000, 3))
        mixed[rng.random(4_000) >= share] -= 4
        assert abs(quality.estimate_prior(good, mixed) - share) < 0.07
    assert quality.estimate_prior(good[:5], mixed) == 0.5


def test_quality_of_held_out_texts(spark):
    rows = [(i, prose(i) if i % 4 else prose(i).upper().replace(" ", "!! ")) for i in range(400)]
    marks = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400)] + [(None, 1), (7, None)], "doc_id BIGINT, quality INT")
    docs = docs_of(spark, rows)
    model = quality.train_quality(docs, marks)
    unseen = quality.score_quality(docs, model).where(held_out("doc_id")).collect()
    assert np.mean([(r.score >= quality.ACCEPTED_FROM) == (r.doc_id % 4 > 0) for r in unseen]) > 0.95
    assert quality.keep_accepted(docs, model).columns == docs.columns
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs_of(spark, ODD), model).collect())
    untrained = quality.train_quality(docs, marks.limit(0))
    assert {r.score for r in quality.score_quality(docs_of(spark, ODD), untrained).collect()} == {0.5}


def test_licences_in_other_words(spark):
    known = licences.known_licences(spark, {"Free Licence\nUse it as you recognise fit.": "Free", "Under the Free License.": "Free"})
    rows = ODD + [(10, "FREE LICENSE\n\nCopyright 2020 Someone\nuse it as you recognize fit"), (11, "Text.\nunder the free-licence"),
                  (12, "Text\nUnder the free licence!"), (13, "Free Licence")]
    found = {(r.doc_id, r.licence, r.line) for r in licences.find_licences(docs_of(spark, rows), known).collect()}
    assert found == {(10, "Free", None), (12, "Free", 1)}


def test_common_licences_at_any_line_width(spark):
    shipped = {path.stem: path.read_text("utf-8") for path in Path(licences.__file__).with_name("licence_texts").glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-3-Clause", "MIT", "ISC"} <= set(shipped)
    rows, expected = [], set()
    for name, text in shipped.items():
        heading = licences.HEADINGS.get(name, [""])[0]
        for width in (50, 64, 72, 79, 100, 10_000):
            # Copyright statements keep their lines, as they do in real copies.
            paragraphs = [p if re.search(r"copyright\s+\(c\)", p, re.I) else textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False)
                          for p in re.split(r"\n\s*\n", text)]
            expected.add((len(rows), name.partition("_")[0]))
            rows.append((len(rows), f"{heading}\n\nCopyright (c) 2021, Jane Doe\n\n" + "\n\n".join(paragraphs)))
    found = licences.find_licences(docs_of(spark, rows), licences.known_licences(spark)).where("line IS NULL")
    assert {(r.doc_id, r.licence) for r in found.collect()} == expected


@pytest.mark.parametrize("line, is_statement", [
    ("Copyright 2020 Jane Doe", True), ("(c) 2020 Jane Doe", True), ("© Jane Doe", True), ("Copyright The Doe Authors", True),
    ("Copyright [yyyy] [name]", True), ("copyright notice and this permission notice appear in all copies.", False),
    ("COPYRIGHT HOLDERS BE LIABLE", False), ("(c) You must retain", False), ("copyright the software, and", False)])
def test_copyright_statements(line, is_statement):
    assert (licences._words(line) == []) == is_statement
