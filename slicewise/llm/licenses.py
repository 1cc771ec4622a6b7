"""Licence notices in texts: which licences a text names, where, and how much they restrict."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose every occurrence is counted and located, with their labels.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Further phrases that name a licence, with its identifier.
LICENSE_NAMES = {
    "apache license": "apache-2.0",
    "licensed under apache": "apache-2.0",
    "mit license": "mit",
    "bsd license": "bsd-3-clause",
    "isc license": "isc",
    "mozilla public license": "mpl-2.0",
    "eclipse public license": "epl-2.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "boost software license": "bsl-1.0",
    "cc0": "cc0-1.0",
    "public domain": "public-domain",
    "the unlicense": "unlicense",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
}

#: How much a licence restricts reuse, from 0 (free) to 1 (none allowed), by start of identifier;
#: the longest start that fits decides.
RESTRICTIONS = {
    "public-domain": 0.0, "unlicense": 0.0, "cc0": 0.0, "mit": 0.1, "isc": 0.1, "bsd": 0.1,
    "bsl": 0.1, "zlib": 0.1, "apache": 0.1, "cc-by": 0.2, "mpl": 0.4, "epl": 0.4, "lgpl": 0.5,
    "cc-by-sa": 0.5, "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.9, "cc-by-nd": 0.9, "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.6

_TAG = "spdx license identifier"
_TAG_LINE = re.compile(rb"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_RANK = {"or": 1, "and": 2, "with": 3}
_TO_WORDS = bytes(c if chr(c).isalnum() or c >= 0x80 else 0x20
                  for c in bytes(range(256)).lower())

_RESULT = "id long, n_words long, n_base long, first_word long, last_word long, " \
          "base_labels string, labels string, score double"


def restriction(label: str) -> float:
    """The restriction of one licence identifier."""
    fits = [start for start in RESTRICTIONS if label.startswith(start)]
    return RESTRICTIONS[max(fits, key=len)] if fits else UNKNOWN_RESTRICTION


def evaluate_expression(text: str) -> tuple[list[str], float]:
    """The identifiers of a licence expression and the restriction it leaves.

    ``or`` leaves the choice, so the milder side counts; under ``and`` both hold, so the
    stricter one does. ``with`` adds an exception, which takes a tenth off. The expression ends
    where its grammar does; a broken one (an operator without its sides, an open bracket) keeps
    its identifiers and gets the strictest of them.
    """
    names: list[str] = []
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        name, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right),
                       "with": max(0.0, left - 0.1)}[name])

    operand_next = True
    try:
        for token in _TOKEN.findall(text):
            lower = token.lower()
            if token == "(":
                if not operand_next:
                    break
                waiting.append(token)
            elif token == ")":
                while waiting[-1] != "(":
                    apply()
                waiting.pop()
            elif lower in _RANK:
                while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[lower]:
                    apply()
                waiting.append(lower)
                operand_next = True
            elif operand_next:
                if not (waiting and waiting[-1] == "with"):
                    names.append(lower)
                values.append(restriction(lower))
                operand_next = False
            else:
                break
        while waiting:
            apply()
        return names, values[0] if values else 0.0
    except (IndexError, KeyError):
        return names, max(map(restriction, names), default=0.0)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices and tags in whole texts; one row per input row.

    Columns: the id, ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of
    places of the phrases in ``NOTICES`` and the smallest and largest word they start at;
    ``base_labels``; ``labels`` with the licences named by other phrases and by SPDX tags; and
    ``score``, the strictest restriction found (0 without any). Words are runs of ASCII letters,
    digits and non-ASCII characters, A-Z in lower case. A NULL text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = ahocorasick.Automaton()
        for phrase in (*NOTICES, *LICENSE_NAMES, _TAG):
            machine.add_word(f" {phrase} ", (phrase, len(phrase) + 1))
        machine.make_automaton()
        for batch in batches:
            rows = [_scan(text.as_py() or b"", machine) for text in batch.column(1)]
            columns = list(zip(*rows, strict=True)) or [[] for _ in range(7)]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                [field.split()[0] for field in _RESULT.split(", ")])

    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary")) \
        .mapInArrow(run, _RESULT)
    return found.withColumnRenamed("id", id_col)


def _scan(text: bytes, machine: ahocorasick.Automaton) -> tuple:
    words = text.translate(_TO_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, score, tagged = [], set(), set(), 0.0, False
    for end, (phrase, length) in machine.iter(line):
        if phrase in NOTICES:
            starts.append(end - length)
            base.add(NOTICES[phrase])
            score = max(score, restriction(NOTICES[phrase]))
        elif phrase == _TAG:
            tagged = True
        else:
            labels.add(LICENSE_NAMES[phrase])
            score = max(score, restriction(LICENSE_NAMES[phrase]))
    for tag in set(_TAG_LINE.findall(text)) if tagged else ():
        names, value = evaluate_expression(tag.decode("utf-8", "replace"))
        labels.update(names)
        score = max(score, value)
    first, last = (line.count(" ", 0, min(starts)), line.count(" ", 0, max(starts))) \
        if starts else (None, None)
    return (len(words), len(starts), first, last, ",".join(sorted(base)),
            ",".join(sorted(base | labels)), score)
