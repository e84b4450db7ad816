"""Secrets in texts: known forms, and values in a credential's place that are hard to guess.

How hard a value is to guess is the least cost of cutting it into parts that a guesser
would try: common words, dates, repeats, walks over the keyboard, and single characters
for all else. The common words are counted over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.hashing import WordHasher, as_bytes, in_chunks
from casecurve.llm.storage import stored
from casecurve.llm.toxicity import NOT_LETTERS

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A name of a credential, a sign or word that gives its value, and the value.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|code|phrase)?|pwd|pin|secret|token|credentials?|bearer|(?:api|access|private|secret)[\x20_-]?key)["']?"""
    r"""(?:\x20*(?:[:=]>?|->)|\x20(?:is|was))\x20*["']?([^\s"'`,;<>(){}\[\]]{6,})""",
    re.I | re.A,
)

# Costs are log10 of the number of guesses.
CHARACTER = 1.0
CAPITALS = log10(2)
YEARS = 120
DATES = ((re.compile(r"(?:19|20)[0-9]{2}"), log10(YEARS)),) + tuple(
    (re.compile(p), log10(YEARS * 365))
    for p in (
        r"(?:19|20)[0-9]{2}[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:0?[1-9]|[12][0-9]|3[01])",
        r"(?:0?[1-9]|[12][0-9]|3[01])[-/._]?(?:0?[1-9]|[12][0-9]|3[01])[-/._]?(?:19|20)[0-9]{2}",
    )
)
WORD_LENGTHS = range(3, 21)
DATE_LENGTHS = range(4, 11)
PERIODS = range(1, 5)
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
#: A walk starts at one of about 40 keys and has about two ways to go on.
WALK_START, WALK_STEP = log10(40), log10(2)


def _neighbours() -> set[str]:
    """Pairs of keys next to each other on the keyboard, and of characters next to each other in order."""
    place = {c: (y, x) for y, row in enumerate(KEYBOARD) for x, c in enumerate(row)}
    near = {a + b for a, (y, x) in place.items() for b, (v, u) in place.items() if abs(y - v) <= 1 and abs(x - u) <= 1 and a != b}
    return near | {a + b for a in place for b in place if abs(ord(a) - ord(b)) == 1}


NEIGHBOURS = _neighbours()


def parts(value: str, ranks: dict[str, int]) -> Iterator[list[tuple[int, float]]]:
    """For each end in ``value``, the starts of the parts that end there, with their costs.

    A repeat goes on with what lies up to four characters before it; it and a walk start where they can first start.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    repeats, walk = dict.fromkeys(PERIODS, 0), 0
    for end in range(1, len(value) + 1):
        found = [(end - 1, CHARACTER)]
        for n in WORD_LENGTHS:
            if n > end:
                break
            rank = ranks.get(lower[end - n : end])
            if rank is not None:
                found.append((end - n, log10(rank + 1) + (CAPITALS if lower[end - n : end] != value[end - n : end] else 0)))
        if "0" <= value[end - 1] <= "9":
            for n in DATE_LENGTHS:
                if n > end:
                    break
                found += [(end - n, cost) for pattern, cost in DATES if pattern.fullmatch(value, end - n, end)]
        for p in PERIODS:
            repeats[p] = repeats[p] + 1 if end > p and value[end - 1] == value[end - 1 - p] else 0
            if repeats[p]:
                found.append((end - repeats[p], log10(repeats[p] + 1)))
        walk = walk + 1 if lower[end - 2 : end] in NEIGHBOURS else 0
        if walk >= 2:
            found.append((end - walk - 1, WALK_START + WALK_STEP * walk))
        yield found


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Log10 of the guesses that the cheapest way of cutting up ``value`` takes."""
    least = [0.0]
    for found in parts(value, ranks):
        least.append(min(least[start] + cost for start, cost in found))
    return least[-1]


def secrets_in(text: str, ranks: dict[str, int], least: float) -> list[tuple[int, int, int, str, float]]:
    """All spans of one text as (start, kind, end, name, cost), in order."""
    found = [(*m.span(), 0, m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(*m.span(), 1, m[0]) for m in ACCESS.finditer(text)] + [(*m.span(), 2, m[0]) for m in HEX.finditer(text)]
    spans = [(start, kind, end, KINDS[kind], guess_cost(value, ranks)) for start, end, kind, value in found]
    known = sorted((start, end) for start, end, _, _ in found)
    for m in CONTEXT.finditer(text):
        value = m[1].rstrip(".:!?")
        start, end = m.start(1), m.start(1) + len(value)
        if not any(a < end and start < b for a, b in known):
            cost = guess_cost(value, ranks)
            if cost >= least:
                spans.append((start, 3, end, KINDS[3], cost))
    return sorted(spans)


def _word_counts(batches):
    import pyarrow as pa

    hasher = WordHasher(NOT_LETTERS)
    for batch in batches:
        texts = as_bytes(batch.column(0))
        for part in in_chunks(texts, 1 << 21):
            words = hasher.words(texts[part])
            joined = b" ".join(texts[part])
            _, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            spelled = [joined[a:b].lower().decode("utf-8", "replace") for a, b in zip(words.first[at].tolist(), words.last[at].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(spelled, pa.string()), pa.array(counts.astype(np.int64))], ["word", "n"])


def common_words(documents: DataFrame, text_column: str = "text", most: int = 20_000) -> dict[str, int]:
    """The ``most`` frequent words of 3 to 20 letters in all documents, with their ranks from 1."""
    counts = documents.select(F.col(text_column).cast("string")).mapInArrow(_word_counts, "word string, n long")
    counts = counts.where(F.char_length("word").between(WORD_LENGTHS[0], WORD_LENGTHS[-1])).groupBy("word").agg(F.sum("n").alias("n"))
    # Written down first: a limit that is collected at once sends so many rows of every task to the driver.
    first = stored(counts.orderBy(F.col("n").desc(), "word").limit(most), "common-words").collect()
    return {r.word: i + 1 for i, r in enumerate(sorted(first, key=lambda r: (-r.n, r.word)))}


def _found(batches, ranks: dict[str, int], least: float):
    import pyarrow as pa

    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("name", pa.string()), ("cost", pa.float64())])
    for batch in batches:
        spans = [secrets_in(text, ranks, least) if text else [] for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["id", "spans"])


def credentials(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 10.0) -> DataFrame:
    """Find secrets in every document: ``id`` and ``spans``.

    ``spans`` is an array of (``start``, ``kind``, ``end``, ``name``, ``cost``), by start and
    then in the order of ``KINDS``; places count characters from 0, ends are exclusive, and the
    cost is log10 of the guesses it takes to find the value. Assignments, access keys and
    long hexadecimal numbers count by their form. Other values behind the name of a credential
    count from a cost of ``least``, so a word such as "required" does not.

    Null and empty texts have no spans. Each row is a document of its own, also where ids
    are null or repeated. Without any words all values are judged by their characters.
    """
    ranks = common_words(documents, text_column)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    spans = "array<struct<start: long, kind: int, end: long, name: string, cost: double>>"
    return rows.mapInArrow(lambda batches: _found(batches, ranks, least), f"id long, spans {spans}")
