"""Licence scan by canonical digest lookup.

A licence text and its variants (case, punctuation, copyright lines, British and American spelling)
have one canonical form; its digest is looked up among those of known texts: full licences, which
stand in the folder ``licence_texts``, and short notices.  Whole documents, single lines and runs of
lines with as many words as a known text are looked up alike, since licences stand on lines of their
own inside other text.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from importlib import resources
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.common import stored, texts_of
from cinerank.ship import ship_to_workers

#: Short notices by which texts declare a licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]
#: Title lines that many copies of a full text begin with.
TITLES = {"MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
          "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"]}
#: What follows this line, a guide to applying the licence, is left out in many copies.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Spellings that count as the same word.
EQUIVALENT = [("licence", "license"), ("licenced", "licensed"), ("acknowledgement", "acknowledgment"),
              ("favour", "favor"), ("honour", "honor"), ("https", "http"), ("organisation", "organization"), ("merchantibility", "merchantability"),
              ("noncommercial", "non commercial"), ("sublicence", "sublicense"), ("whilst", "while"), ("wilful", "willful")]
OTHER_SPELLING = " (?:" + "|".join(other for other, _ in EQUIVALENT) + ") "
#: Lines that name a copyright's owner; wrapped sentences of a licence can begin with the same word.
COPYRIGHT_LINE = (r"(?i)^\W*(?:(?:copyrights?\b|\(c\))(?!\W*(?:notices?|licen[cs]es?|holders?|owners?|owned|ownership|lines?|doctrines?|patents?|also|like|rights?|laws?|interests?|"
                  r"treaty|disclaimers?|statements?|status|permission|and|or|on|in|to|the|you|if|is|as|for|under|that|accompany|"
                  r"prominently|resulting|related|conditions?|protection)\b)|©|all rights reserved\W*$)")


def _canonical_line(line: Column) -> Column:
    lower = F.lower(line)  # in ASCII lines a plain character class, which is much faster, means the same
    words = F.when(F.octet_length(line) == F.char_length(line), F.regexp_replace(lower, "[^a-z0-9]+", " ")).otherwise(
        F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "))
    plain = F.concat(F.lit(" "), words, F.lit(" "))
    spelled = plain
    for other, one in EQUIVALENT:
        spelled = F.replace(spelled, F.lit(f" {other} "), F.lit(f" {one} "))
    words = F.when(F.regexp_like(plain, F.lit(OTHER_SPELLING)), spelled).otherwise(plain)
    return F.when(F.regexp_like(line, F.lit(COPYRIGHT_LINE)), "").otherwise(F.trim(words))


def canonical_lines(text: Column) -> Column:
    """Per line of ``text`` its lower-case words in one spelling, joined by single blanks; copyright lines are empty."""
    return F.transform(F.split(text, "\n"), _canonical_line)


def canonical(lines: Column) -> Column:
    """The canonical form of a whole text from that of its lines."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def full_texts() -> list[tuple[str, str]]:
    """Names and full texts of common licences."""
    files = sorted((resources.files("cinerank.llm") / "licence_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt")]


def known_texts() -> list[tuple[str, str]]:
    """Notices and full texts, these also with their titles, and without a guide at the end or numbers of short lists."""
    out, full = [*NOTICES], full_texts()
    full += [(name, re.sub(r"(?m)^\d\. ", "", text)) for name, text in full if name.startswith("BSD")]
    for name, text in full:
        out.append((name, text))
        out += [(name, f"{title}\n{text}") for title in TITLES.get(name, [])]
        terms, end, _ = text.partition(END_OF_TERMS)
        out += [(name, terms), (name, terms + end)] if end else []
    return out


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence`` and ``digest`` of each known text, its ``n_words``, first words (``opening``) and last word (``closing``)."""
    words = spark.createDataFrame(known_texts() if texts is None else texts, "licence string, text string").select(
        "licence", canonical(canonical_lines(F.col("text"))).alias("words"))
    return words.select("licence", F.sha2("words", 256).alias("digest"), F.size(F.split("words", " ")).alias("n_words"),
                        F.substring_index("words", " ", 4).alias("opening"),
                        F.substring_index("words", " ", -1).alias("closing")).distinct()


def matching_runs(lines: list[str], forms: dict[str, set[tuple[int, str]]], digests: set[str]) -> list[tuple[int, str]]:
    """First line and digest of each run of several canonical lines that is a known text, but not of the whole list.

    ``forms`` has the numbers of words and last words of known texts by their first word.  Of runs
    within each other only the longest counts."""
    full = [(i, line) for i, line in enumerate(lines) if line]
    ends = list(accumulate(line.count(" ") + 1 for _, line in full))
    line_at = {end: k for k, end in enumerate(ends)}
    found, covered = [], -1
    for k, (i, line) in enumerate(full):
        for n, closing in sorted(forms.get(line.split(" ", 1)[0], ()), reverse=True):
            last = line_at.get((ends[k - 1] if k else 0) + n, -1)
            if last <= max(k, covered) or last - k + 1 == len(full) or full[last][1].rsplit(" ", 1)[-1] != closing:
                continue
            digest = hashlib.sha256(" ".join(text for _, text in full[k:last + 1]).encode()).hexdigest()
            if digest in digests:
                found.append((i, digest))
                covered = last
                break
    return found


def _runs(lines: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` and ``digest`` of runs of lines that are known texts."""
    ship_to_workers(lines.sparkSession)
    forms, digests, openings = defaultdict(set), set(), set()
    for row in known.filter("opening != ''").collect():
        forms[row.opening.split(" ")[0]].add((row.n_words, row.closing))
        digests.add(row.digest)
        openings.add(re.escape(row.opening))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(doc_id, *run) for doc_id, own in zip(frame["doc_id"], frame["lines"])
                                for run in matching_runs(own, forms, digests)], columns=["doc_id", "line_no", "digest"])

    begun = F.regexp_like(canonical(F.col("lines")), F.lit(f"(?:^| )(?:{'|'.join(sorted(openings))})(?: |$)"))
    return lines.filter((F.size("lines") > 1) & begun).mapInPandas(
        search, f"doc_id {dict(lines.dtypes)['doc_id']}, line_no int, digest string")


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Finds known licence texts that make up a whole document, or a line or several lines of it.

    ``known`` comes from ``known_digests``, by default that of all known texts.  Returns one row per
    match: ``doc_id``, ``line_no`` of its first line (from 0; -1 for the whole document), ``licence``
    and ``digest``.  Null and empty texts match nothing.
    """
    known = known_digests(docs.sparkSession) if known is None else known
    lines = texts_of(docs).select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    units = lines.select("doc_id", F.posexplode(F.concat(
        F.array(canonical(F.col("lines"))), F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.slice("lines", 1, 0)))).alias("pos", "unit"))
    digests = units.filter("unit != ''").select("doc_id", (F.col("pos") - 1).alias("line_no"), F.sha2("unit", 256).alias("digest"))
    return digests.unionByName(_runs(lines, known)).join(known.select("licence", "digest").distinct(), "digest").select(
        "doc_id", "line_no", "licence", "digest")


def licences_of(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per document of ``docs`` in which a licence is found: ``doc_id``, sorted ``licences``, ``n_notices``
    and ``whole_text`` (whether the document is nothing but a licence text)."""
    return stored(scan_licences(docs, known), "licence-lines").groupBy("doc_id").agg(
        F.array_sort(F.collect_set("licence")).alias("licences"), F.count_if(F.col("line_no") >= 0).alias("n_notices"),
        F.max(F.col("line_no") < 0).alias("whole_text"))
