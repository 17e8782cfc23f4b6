"""Recognises licences by the digest of their whole text in a canonical form.

Two copies of a licence differ in case, punctuation, line breaks, the copyright line and
spellings such as licence and license. With those differences removed, equal licences have
equal digests, and finding them is a join on the digest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm.batches import texts_of

#: Spellings that count as equal, each replaced by the second. Hyphens are dropped before.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized",
    "favour": "favor", "fulfilment": "fulfillment", "honour": "honor", "https": "http", "initialise": "initialize",
    "judgement": "judgment", "labour": "labor", "licence": "license", "licenced": "licensed",
    "licences": "licenses", "licencing": "licensing", "modelling": "modeling", "organisation": "organization",
    "programme": "program", "recognise": "recognize", "sublicence": "sublicense", "utilise": "utilize",
    "whilst": "while",
}

#: One-line notices that put a text under a licence.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
}

#: Headings that copies of a licence have or lack, where its text here has none.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
}

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_WORD = re.compile(r"[^\W_]+")
_HYPHENS = re.compile("[-‐-―]")
#: A statement names a sign, a year, a blank to fill in, or a holder. Licences also have lines
#: that start with the word, as in "copyright notice", and clauses marked (c).
_COPYRIGHT_LINE = re.compile(r"""[\W_]*(?:
    copyright:?\s*(?:\(c\)|©|[\[<{]|[0-9])
    | copyright:?\s+(?!(?:notices?|holders?|owners?|ownership|licen[sc]es?|laws?|lines?|disclaimers?|permissions?|interests?
                     |treaty|treaties|statements?|doctrines?|resulting|and|or|of|on|in|to|if|is|are|the\s+(?:software|library))\b|the\s*$)[^\W_]
    | \(c\)\s*(?:copyright|[0-9]|.*\b(?:19|20)[0-9][0-9]\b)
    | © | all\s+rights\s+reserved)""", re.VERBOSE)


def _words(line: str) -> list[str]:
    """The canonical words of one line; a copyright line has none."""
    line = line.lower()
    if _COPYRIGHT_LINE.match(line):
        return []
    words = _WORD.findall(_HYPHENS.sub("", line))
    return list(map(EQUIVALENT_WORDS.get, words, words))


def digests(text: str) -> Iterator[tuple[int | None, str]]:
    """The digest of the whole text, with None, and of each of its lines, with its number."""
    lines = [" ".join(_words(line)) for line in text.split("\n")]
    whole = " ".join(filter(None, lines))
    if whole:
        yield None, hashlib.sha256(whole.encode()).hexdigest()
        if len(lines) > 1:
            yield from ((at, hashlib.sha256(line.encode()).hexdigest()) for at, line in enumerate(lines) if line)


def _copies(licence: str, text: str) -> Iterator[str]:
    """The text with and without its heading, and with and without what follows its terms."""
    for part in {text, "".join(text.partition(_END_OF_TERMS)[:2])}:
        yield part
        if licence in HEADINGS:
            yield from (f"{heading}\n\n{part}" for heading in HEADINGS[licence])
        else:
            yield re.split(r"\n\s*\n", part.strip(), maxsplit=1)[-1]


def known_licences(spark: SparkSession, texts: Mapping[str, str] | None = None) -> DataFrame:
    """``digest, licence`` of full licence texts and notices, given as text to licence name.

    Without ``texts``, the notices above and the licence texts that come with this package,
    whose files are named by licence and, after an underscore, wording.
    """
    if texts is None:
        shipped = Path(__file__).with_name("licence_texts")
        named = [(path.stem.partition("_")[0], path.read_text("utf-8")) for path in sorted(shipped.glob("*.txt"))]
        texts = NOTICES | {copy: licence for licence, text in named for copy in _copies(licence, text)}
    known = {digest: licence for text, licence in texts.items() for at, digest in digests(text) if at is None}
    return spark.createDataFrame(list(known.items()), "digest string, licence string")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, licence, line``: texts, and single lines of texts, that are a known licence.

    ``line`` is null where the whole text is the licence, else the number of the line, from
    0. Rows without a match, and null or empty texts, give no row; repeated rows each give
    theirs. ``known`` has ``digest, licence``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *part) for row, text in enumerate(texts_of(batch.column(1))) for part in digests(text)]
            rows, lines, hashes = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(lines, pa.int32()),
                                              pa.array(hashes, pa.string())], ["doc_id", "line", "digest"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    parts = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, line int, digest string")
    return parts.join(known.select("digest", "licence"), "digest").select("doc_id", "licence", "line")
