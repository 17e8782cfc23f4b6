"""Personal data in texts: fixed formats, and identifiers found by the words before them.

Emails, IPv4 addresses, card numbers and phone numbers have formats that are matched
directly. They also serve as seeds: word pairs that stand before many different seeds, and not
before too many ordinary words near them, become candidate patterns, everything that follows such a pair anywhere in the corpus is counted
for or against it, and pairs that almost only introduce identifiers then mark identifiers
in formats nobody listed. Scores pass between patterns and instances for a few rounds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Container, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.llm.batches import replace_texts, texts_of
from textgraph.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

#: Bits of the filter that keeps most pairs that are no candidates out of the shuffle. A join
#: removes those that pass it, so its size changes the work but not the patterns.
FILTER_BITS = 1 << 24

#: Copies of each candidate, so that what follows a very common pair is spread over tasks.
SALTS = 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_PART = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")  # a token with a digit or an @
_IDENTIFIER = re.compile(r"[^\s0-9@]*+[0-9@]\S*+(?: [().-]*+[0-9][0-9().-]*+(?!\S))*+")
_EDGES = "\"'`.,;:!?*#$%&|<>[]{}"

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for match in _AT_DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            yield start, end


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _DOTTED.finditer(text):
        if match.end() - match.start() < 7:
            continue
        parts = list(_PART.finditer(text, match.start(), match.end()))
        for at in range(0, len(parts) - 3, 4):
            four = parts[at:at + 4]
            if all(len(p.group().lstrip("0")) <= 3 and int(p.group()[-3:]) <= 255 for p in four):
                yield four[0].start(), four[3].end()


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                yield match.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match.group())) <= 15:
            yield match.span()


def fixed_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of every fixed-format match, by kind as in ``KINDS``, then place.

    Per kind, matches are leftmost and do not overlap; one that fails its check (parts up to
    255, 16 to 19 digits with a right check digit, 8 to 15 digits) is passed over whole.
    """
    found = []
    if "@" in text:
        found += [("email", *span) for span in _emails(text)]
    found += [("ip", *span) for span in _addresses(text)]
    found += [("card", *span) for span in _cards(text)]
    if "+" in text:
        found += [("phone", *span) for span in _phones(text)]
    return found


def _key(text: str) -> int:
    """A stand-in for an instance, so that personal data itself is never shuffled."""
    return xxhash.xxh64_intdigest(text.strip(_EDGES).lower()) - (1 << 63)


def _pair_before(text: str, start: int) -> str | None:
    """The two whole words before ``start``, if white space parts them from it."""
    if not start or not text[start - 1].isspace():
        return None
    reach = 64
    while len(words := text[max(0, start - reach):start].lower().split()) < 3 and reach < start:
        reach *= 2  # the first word read may be cut, so a third one is needed
    return " ".join(words[-2:]) if len(words) > 1 else None


class Covered:
    """Tells whether a stretch of text meets one of ``spans``, in steps that grow with the log of their number."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []  # the furthest end of all spans up to here
        for _, start, end in sorted(spans, key=lambda span: span[1]):
            self.starts.append(start)
            self.ends.append(max(end, self.ends[-1]) if self.ends else end)

    def meets(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


class PairFilter:
    """Holds all candidate pairs and, being of fixed size, some other pairs too."""

    def __init__(self, candidates: DataFrame) -> None:
        cells = (candidates.select(F.xxhash64("pattern").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))
                 .groupBy(F.expr("bit div 64").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
                 .toArrow())  # FILTER_BITS / 64 rows at most
        words = np.zeros(FILTER_BITS // 64, "<i8")
        words[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self.bits = words.tobytes()

    def __contains__(self, pair: str) -> bool:
        bit = xxhash.xxh64_intdigest(pair, 42) % (len(self.bits) * 8)  # as Spark's xxhash64
        return bool(self.bits[bit >> 3] >> (bit & 7) & 1)


class Places:
    """What stands at the tokens of ``text``, whose fixed-format ``spans`` are known."""

    def __init__(self, text: str, spans: list[Span]) -> None:
        self.text = text
        self.starts = {start: (kind, start, end) for kind, start, end in spans}
        self.covered = Covered(spans)

    def at(self, start: int, end: int) -> Span | None:
        """The span that the token from ``start`` to ``end`` begins; none if it is within another.

        The kind is that of the fixed-format span that starts there, "id" for another token
        with a digit or an @, and "word" for anything else.
        """
        lead = next((i for i in range(start, min(start + 4, end)) if i in self.starts), None)
        if lead is not None:
            return self.starts[lead]
        if self.covered.meets(start, end):
            return None
        found = _IDENTIFIER.match(self.text, start)
        if not found:
            return "word", start, end
        body = found.group()
        left = start + len(body) - len(body.lstrip(_EDGES))
        right = start + len(body.rstrip(_EDGES))
        return ("id", left, right) if left < right and not self.covered.meets(left, right) else None


def fills(text: str, patterns: Container[str], spans: list[Span]) -> Iterator[tuple[str, Span]]:
    """Each place after a pair in ``patterns``: the pair, and the span there, as ``Places`` has it."""
    words = text.lower().split()
    if not any(f"{a} {b}" in patterns for a, b in zip(words, words[1:])):
        return
    places = Places(text, spans)
    one = two = None
    for match in _TOKEN.finditer(text):
        if one is not None and (pair := f"{one} {two}") in patterns and (span := places.at(*match.span())):
            yield pair, span
        one, two = two, match.group().lower()


def first_evidence(texts: list[str]) -> set[tuple[str, int, str]]:
    """For and against the pairs before identifiers in ``texts``: ``(pair, instance, role)``.

    Roles are "seed", the kind of any other identifier, and "word". Words are given only for
    pairs that seeds follow too, and no more of them than seeds: few are enough to show that
    a pair does not introduce identifiers, and there are never more rows than twice the identifiers.
    """
    seen = set()
    spans = [fixed_spans(text) for text in texts]
    for text, found in zip(texts, spans):
        seen.update((pair, _key(text[start:end]), "seed") for _, start, end in found if (pair := _pair_before(text, start)))
    wanted = Counter(pair for pair, _, _ in seen)
    for text, found in zip(texts, spans):
        places = None
        for match in _MARKED.finditer(text):
            places = places or Places(text, found)
            span = places.at(*match.span())
            if span and (span[0] == "id" or span[1] > match.start()) and (pair := _pair_before(text, match.start())):
                seen.add((pair, _key(text[span[1]:span[2]]), span[0]))
        for pair, (kind, start, end) in fills(text, wanted, found):
            if kind == "word" and (row := (pair, _key(text[start:end]), kind)) not in seen:
                seen.add(row)
                wanted[pair] -= 1
                if not wanted[pair]:
                    del wanted[pair]
    return seen


def learn_patterns(docs: DataFrame, text_col: str = "text", min_seeds: int = 5, min_score: float = 0.9,
                   rounds: int = 3) -> dict[str, str]:
    """Word pairs that introduce identifiers, with the kind they introduce.

    A pair needs ``min_seeds`` distinct seeds after it, however large the corpus. Its score is the summed belief in
    its distinct instances divided by their number, ordinary words counting as 0; an
    identifier's belief is the score of the best accepted pair before it, a seed's is 1.
    Pairs with ``min_score`` after ``rounds`` rounds are returned.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())

    def rows(seen: Iterable[tuple[str, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*seen)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], ["pattern", "instance", "kind"])

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows(first_evidence(texts_of(batch.column(0))))

    checkpoint_dir(docs.sparkSession)
    # At best all identifiers after a pair are believed, and no more words follow it than were seen.
    best = F.col("named") / (F.col("named") + F.col("words"))
    candidates = (texts.mapInArrow(introduce, "pattern string, instance bigint, kind string").distinct()
                  .groupBy("pattern").agg(F.count_if(F.col("kind") == "seed").alias("n"), F.count_if(F.col("kind") != "word").alias("named"),
                                          F.count_if(F.col("kind") == "word").alias("words"))
                  .where((F.col("n") >= min_seeds) & (best >= min_score))
                  .select("pattern").checkpoint())
    if candidates.isEmpty():
        return {}
    wanted = docs.sparkSession.sparkContext.broadcast(PairFilter(candidates))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {(pair, _key(text[start:end]), kind) for text in texts_of(batch.column(0))
                    for pair, (kind, start, end) in fills(text, wanted.value, fixed_spans(text))}
            yield rows(seen)

    salted = candidates.select("pattern", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    edges = (texts.mapInArrow(follow, "pattern string, instance bigint, kind string").distinct()
             .withColumn("salt", F.pmod("instance", F.lit(SALTS)).cast("int"))
             .join(salted, ["pattern", "salt"], "left_semi").drop("salt").checkpoint())
    named = edges.where(F.col("kind") != "word")  # no word is ever believed
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
    believed = (edges.where(F.col("kind").isin(*KINDS)).select("instance", F.col("kind").alias("as_kind")).distinct()
                .withColumn("belief", F.lit(1.0)))
    seeds_known = believed
    for _ in range(rounds):
        accepted = (named.join(believed, "instance").groupBy("pattern", "as_kind").agg(F.sum("belief").alias("good"))
                    .groupBy("pattern").agg(F.max_by("as_kind", F.struct("good", "as_kind")).alias("as_kind"),
                                            F.max("good").alias("good"))
                    .join(sizes, "pattern").select("pattern", "as_kind", (F.col("good") / F.col("size")).alias("score"))
                    .where(F.col("score") >= min_score).checkpoint())
        found = (edges.where(F.col("kind") == "id").join(accepted, "pattern").groupBy("instance")
                 .agg(F.max_by("as_kind", F.struct("score", "as_kind")).alias("as_kind"), F.max("score").alias("belief")))
        believed = seeds_known.unionByName(found).groupBy("instance", "as_kind").agg(F.max("belief").alias("belief"))
    return {r.pattern: r.as_kind for r in accepted.collect()}


def all_spans(text: str, patterns: dict[str, str]) -> list[Span]:
    """Fixed-format spans and those that learned patterns add, by kind as in ``KINDS``, then place."""
    found = fixed_spans(text)
    if patterns:
        found += [(patterns[pair], start, end) for pair, (kind, start, end) in fills(text, patterns, found) if kind == "id"]
        found.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    return found


def find_personal_data(docs: DataFrame, patterns: dict[str, str], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, spans``: for every row, its personal data as ``kind, start, end, fixed`` structs.

    Places count code points, ends are exclusive. ``fixed`` is false for spans that only
    learned patterns found. Null and empty texts have no spans; repeated rows are kept.
    """
    table = docs.sparkSession.sparkContext.broadcast(patterns)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts_of(batch.column(1)):
                found = all_spans(text, table.value)
                fixed = set(fixed_spans(text)) if table.value and found else found
                rows.append([{"kind": k, "start": a, "end": b, "fixed": (k, a, b) in fixed} for k, a, b in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "spans array<struct<kind: string, start: int, end: int, fixed: boolean>>")


def redact(text: str, patterns: dict[str, str]) -> str:
    """``text`` with each stretch of personal data replaced by its kind, as in ``<EMAIL>``."""
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in all_spans(text, patterns)):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame, patterns: dict[str, str], text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with personal data in the texts replaced; no shuffle."""
    table = docs.sparkSession.sparkContext.broadcast(patterns)
    return replace_texts(docs, text_col, lambda text: redact(text, table.value))
