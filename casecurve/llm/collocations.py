"""Phrases whose words keep together, mined level by level from a relation of occurrences (SETM).

The relation holds the words of every piece of text in order. A level joins each phrase
with the word behind it, which lies at the next position, counts the groups, and
keeps the occurrences of frequent ones: only these can be part of longer frequent phrases.
Every level's relation is written to the shared folder.

Most phrases occur once, so they are first counted by 40-bit hashes, which take little room in a
shuffle. Where a hash reaches the number asked for, a bit table of fixed size remembers it; only
phrases it lets pass are counted exactly and go on to the next level.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecurve.llm.hashing import WordHasher, Words, as_bytes, in_chunks, mix
from casecurve.llm.storage import stored

PIECE_ENDS = b".,;:!?" + bytes(range(0x0A, 0x0E))
#: Words are 64-bit hashes, 0 stands between pieces. A row lists its distinct ones and each word's place
#: among them. A phrase's key is its words' hashes, 8 bytes each.
RELATION = "lang string, words binary, places binary"
#: A word's hash follows from its text, so only that is written down.
VOCABULARY = pa.list_(pa.struct([("text", pa.binary()), ("f", pa.int64())]))
TOKENS = f"{RELATION}, n long, vocabulary array<struct<text: binary, f: long>>"
#: The words of counted phrases are listed like those of the relation.
PACKED = "lang string, part int, words binary, places binary, counts binary, texts array<binary>"
COUNTS = "lang string, key binary, f long, text binary"
BUCKETS = "part int, gaps binary, counts binary"
HASH_BITS = 40
#: The bit table has 2^26 bits, in words of 64.
BITS = 26
#: Words in a row of the relation, and words counted at a time. A task reads a whole row group, so these are small.
ROW, AT_A_TIME = 1 << 15, 1 << 22
SMALL_GROUPS = {"parquet.block.size": 1 << 24}


def _keys(hashes: np.ndarray):
    """Rows of word hashes as an Arrow column of keys."""
    width = 8 * (hashes.shape[1] if hashes.ndim > 1 else 1)
    data = np.ascontiguousarray(hashes)
    offsets = np.arange(len(hashes) + 1, dtype=np.int64) * width
    large = pa.Array.from_buffers(pa.large_binary(), len(hashes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return large.cast(pa.binary())


def _place_type(distinct: np.ndarray):
    return np.uint16 if len(distinct) <= 1 << 16 else np.uint32


def _listed(rows: list[np.ndarray]) -> list:
    """Arrow columns with each row's distinct words and every word's place among them."""
    distinct, places = zip(*(np.unique(r, return_inverse=True) for r in rows)) if rows else ((), ())
    small = [p.astype(_place_type(d)) for d, p in zip(distinct, places)]
    return [pa.array([x.tobytes() for x in some], pa.binary()) for some in (distinct, small)]


def _unlisted(distinct: bytes, places: bytes) -> np.ndarray:
    distinct = np.frombuffer(distinct, dtype=np.uint64)
    return distinct[np.frombuffer(places, dtype=_place_type(distinct))]


def _relation(lang: str, rows: list[np.ndarray]) -> list:
    """Arrow columns of the relation for some runs of words."""
    return [pa.array([lang] * len(rows)), *_listed(rows)]


def _blocks(batches):
    """The relation's rows one by one, as language and words."""
    for batch in batches:
        for lang, distinct, places in zip(*batch.columns[:3]):
            yield lang.as_py(), _unlisted(distinct.as_buffer(), places.as_buffer())


def _gathered(batches):
    """The words of many rows of a language at a time."""
    held = defaultdict(list)
    for lang, words in _blocks(batches):
        held[lang].append(words)
        if sum(map(len, held[lang])) > AT_A_TIME:
            yield lang, np.concatenate(held.pop(lang))
    for lang, some in held.items():
        yield lang, np.concatenate(some)


def _rows(lang: str, relation: np.ndarray):
    """The relation cut into rows behind ends of pieces."""
    ends = np.flatnonzero(relation == 0) + 1
    cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(ROW, len(relation), ROW))], (0, len(relation))))
    rows = [relation[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    n = pa.array([int(np.count_nonzero(r)) for r in rows], pa.int64())
    return pa.RecordBatch.from_arrays([*_relation(lang, rows), n, pa.nulls(len(rows), VOCABULARY)], ["lang", "words", "places", "n", "vocabulary"])


def _vocabulary(lang: str, held: list[tuple]):
    """One row with the distinct words of several chunks, how they are spelled and how often they occur."""
    _, at, which = np.unique(np.concatenate([h for h, _, _ in held]), return_index=True, return_inverse=True)
    texts = [t for _, some, _ in held for t in some]
    counts = np.bincount(which, np.concatenate([c for _, _, c in held])).astype(np.int64)
    words = pa.StructArray.from_arrays([pa.array([texts[i] for i in at.tolist()], pa.binary()), pa.array(counts)], ["text", "f"])
    words = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pa.RecordBatch.from_arrays([pa.array([lang]), *[pa.nulls(1, pa.binary())] * 2, pa.array([0], pa.int64()), words], ["lang", "words", "places", "n", "vocabulary"])


def _word_hashes(words: Words) -> np.ndarray:
    # A hash of 0 would look like the end of a piece.
    return np.maximum(words.hashes, np.uint64(1))


def _tokens(batches):
    hasher = WordHasher(b" \t" + PIECE_ENDS)
    ends = np.zeros(256, dtype=bool)
    ends[list(PIECE_ENDS)] = True
    held = defaultdict(list)
    for batch in batches:
        langs = batch.column(0).to_pylist()
        texts = as_bytes(batch.column(1))
        for lang in sorted(set(langs)):
            own = [t for t, x in zip(texts, langs) if x == lang]
            for part in in_chunks(own, 1 << 21):
                words = hasher.words(own[part])
                if not len(words.hashes):
                    continue
                joined = b"\n".join(own[part]) + b"\n"
                piece = np.cumsum(ends[np.frombuffer(joined, dtype=np.uint8)], dtype=np.int32)[words.first]
                hashes = _word_hashes(words)
                yield _rows(lang, np.insert(hashes, np.append(np.flatnonzero(np.diff(piece)) + 1, len(piece)), np.uint64(0)))
                distinct, at, counts = np.unique(hashes, return_index=True, return_counts=True)
                held[lang].append((distinct, [joined[a:b].lower() for a, b in zip(words.first[at].tolist(), words.last[at].tolist())], counts))
                if sum(len(h) for h, _, _ in held[lang]) > AT_A_TIME // 8:
                    yield _vocabulary(lang, held.pop(lang))
    for lang, some in held.items():
        yield _vocabulary(lang, some)


def _seed(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "replace"), digest_size=8).digest(), "little"))


def _fold(words: list[np.ndarray], seed: np.uint64) -> np.ndarray:
    """One hash for each phrase, given its first words, its second words and so on."""
    return reduce(lambda h, w: mix(h * np.uint64(0x9E3779B97F4A7C15) + w), words, np.full(len(words[0]), seed))


def _phrases(words: np.ndarray, k: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where phrases of ``k`` words within a piece start, and their words by position."""
    n = max(len(words) - k + 1, 0)
    inside = np.ones(n, dtype=bool)
    for i in range(k):
        inside &= words[i : n + i] != 0
    starts = np.flatnonzero(inside)
    return starts, [words[starts + i] for i in range(k)]


def _bytes_by_place(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on; those that are all 0 compress to nothing."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _numbers(data: bytes, kind) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _hashed(batches, k: int, parts: int):
    """Counts of phrases by hash, cut into ``parts`` ranges of hashes and kept as gaps between them."""
    for lang, words in _gathered(batches):
        hashes, counts = np.unique(_fold(_phrases(words, k)[1], _seed(lang)) >> np.uint64(64 - HASH_BITS), return_counts=True)
        part = (hashes * np.uint64(parts)) >> np.uint64(HASH_BITS)
        numbers, first = np.unique(part, return_index=True)
        each = [slice(a, b) for a, b in zip(first.tolist(), [*first[1:].tolist(), len(part)])]
        gaps = [_bytes_by_place(np.diff(hashes[s], prepend=np.uint64(0))) for s in each]
        columns = [pa.array(numbers.astype(np.int32)), pa.array(gaps, pa.binary()), pa.array([_bytes_by_place(counts[s].astype(np.uint32)) for s in each], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "gaps", "counts"])


def _reaching(rows: pa.Table, least: int) -> pa.Table:
    """The bits of hashes that are counted ``least`` times in a range, as words of the bit table."""
    hashes = np.concatenate([np.cumsum(_numbers(g, np.uint64), dtype=np.uint64) for g in rows["gaps"].to_pylist()])
    counts = np.concatenate([_numbers(c, np.uint32) for c in rows["counts"].to_pylist()])
    distinct, which = np.unique(hashes, return_inverse=True)
    bits = distinct[np.bincount(which, counts) >= least] >> np.uint64(HASH_BITS - BITS)
    return pa.table({"slot": (bits >> np.uint64(6)).astype(np.int32), "bits": (np.uint64(1) << (bits & np.uint64(63))).view(np.int64)})


def bit_table(relation: DataFrame, k: int, parts: int, least: int) -> np.ndarray:
    """A table that lets all phrases of ``k`` words with ``least`` occurrences pass, and few others; it takes 8 MB."""
    hashed = relation.mapInArrow(lambda batches: _hashed(batches, k, parts), BUCKETS)
    bits = hashed.groupBy("part").applyInArrow(lambda rows: _reaching(rows, least), "slot int, bits long")
    slots = bits.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), dtype=np.uint64)
    table[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return table


def _passing(phrases: list[np.ndarray], seed: np.uint64, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of phrases, and which of them the table lets pass."""
    hashes = _fold(phrases, seed)
    bits = hashes >> np.uint64(64 - BITS)
    return hashes, (table[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1


def _packed(lang: str, hashes: np.ndarray, keys: np.ndarray, counts: np.ndarray, parts: int, texts: list | None = None):
    """Counts of phrases, one row for each range of hashes."""
    order = np.argsort(hashes, kind="stable")
    part = ((hashes[order] >> np.uint64(64 - HASH_BITS)) * np.uint64(parts)) >> np.uint64(HASH_BITS)
    numbers, first = np.unique(part, return_index=True)
    each = [order[a:b] for a, b in zip(first.tolist(), [*first[1:].tolist(), len(part)])]
    data = [*_listed([keys[s].ravel() for s in each]), pa.array([_bytes_by_place(counts[s].astype(np.int64)) for s in each], pa.binary())]
    spelled = pa.array([texts and [texts[i] for i in s.tolist()] for s in each], pa.list_(pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(each), pa.string()), pa.array(numbers.astype(np.int32)), *data, spelled], ["lang", "part", "words", "places", "counts", "texts"])


def _spelled(batches, parts: int, table):
    """Counts and spellings of the words that the table lets pass."""
    hasher = WordHasher(b" \t" + PIECE_ENDS)
    for batch in batches:
        for lang, vocabulary in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts, counts = vocabulary.values.field("text").to_pylist(), vocabulary.values.field("f")
            keys = np.concatenate([_word_hashes(hasher.words(texts[part])) for part in in_chunks(texts)])
            hashes, able = _passing([keys], _seed(lang), table.value)
            texts = [t for t, x in zip(texts, able.tolist()) if x]
            yield _packed(lang, hashes[able], keys[able], counts.to_numpy()[able], parts, texts)


def _counted(batches, k: int, parts: int, table):
    """Counts of the phrases of ``k`` words that the table lets pass."""
    for lang, words in _gathered(batches):
        _, phrases = _phrases(words, k)
        hashes, able = _passing(phrases, _seed(lang), table.value)
        distinct, at, counts = np.unique(hashes[able], return_index=True, return_counts=True)
        yield _packed(lang, distinct, np.stack([w[able][at] for w in phrases], axis=1), counts, parts)


def _frequent(rows: pa.Table, k: int, least: int) -> pa.Table:
    """The phrases of a language and range of hashes that occur ``least`` times."""
    keys = np.concatenate([_unlisted(*x) for x in zip(rows["words"].to_pylist(), rows["places"].to_pylist())]).reshape(-1, k)
    counts = np.concatenate([_numbers(x, np.int64) for x in rows["counts"].to_pylist()])
    _, at, which = np.unique(keys.view([("", np.uint64)] * k).ravel(), return_index=True, return_inverse=True)
    f = np.bincount(which, counts).astype(np.int64)
    at, f = at[f >= least], f[f >= least]
    texts = [t for some in rows["texts"].to_pylist() for t in some or ()]
    texts = pa.array([texts[i] for i in at.tolist()] if texts else [None] * len(at), pa.binary())
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(at), pa.string()), "key": _keys(keys[at]), "f": f, "text": texts})


def frequent(packed: DataFrame, k: int, least: int) -> DataFrame:
    """The phrases of ``k`` words with ``least`` occurrences, from the tasks' counts."""
    return packed.groupBy("lang", "part").applyInArrow(lambda rows: _frequent(rows, k, least), COUNTS)


def frequent_runs(words: np.ndarray, k: int, seed: np.uint64, table: np.ndarray) -> np.ndarray:
    """The longest runs whose phrases of ``k`` words all pass the table, with 0 behind each.

    Runs may share words: the phrase that joins them is missing.
    """
    starts, phrases = _phrases(words, k)
    starts = starts[_passing(phrases, seed, table)[1]]
    if not len(starts):
        return words[:0]
    first = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    lengths = np.diff(np.append(first, len(starts))) + k
    ends = np.cumsum(lengths)
    at = np.repeat(starts[first] - (ends - lengths), lengths) + np.arange(ends[-1])
    runs = words[np.minimum(at, len(words) - 1)]
    runs[ends - 1] = 0
    return runs


def _kept(batches, k: int, table):
    for lang, words in _blocks(batches):
        runs = frequent_runs(words, k, _seed(lang), table.value)
        if len(runs):
            yield pa.RecordBatch.from_arrays(_relation(lang, [runs]), ["lang", "words", "places"])


def collocations(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    least: int = 100,
    longest: int = 5,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language, by how much their words keep together.

    Letters A-Z count as small. Phrases lie within a piece of text, between marks and line
    ends, and count with all occurrences, overlapping ones too. One with ``a`` of at least ``least``
    is cut in two parts that occur ``l`` and ``r`` times; ``n`` are all words of the
    language. The score is 1000 * a * n / (l * r), rounded down, at the cut where it
    is lowest (the first of equals). Phrases that only occur within a longer one are left out.
    Ties go to the larger ``a``, then to the smaller phrase.

    Null texts are empty, null languages ``und``, and repeated rows count each time. Words
    are told apart by 64-bit hashes.
    """
    rows = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    tokens = stored(rows.mapInArrow(_tokens, TOKENS), "occurrences", **SMALL_GROUPS)
    sizes = tokens.groupBy("lang").agg(F.sum("n").alias("n"))
    relation = tokens.select("lang", "words", "places").where("words IS NOT NULL")
    context = documents.sparkSession.sparkContext
    # A range of hashes holds about four million phrases.
    parts = ((tokens.agg(F.sum("n")).first()[0] or 0) >> 22) + 1
    table = context.broadcast(bit_table(relation, 1, parts, least))
    vocabulary = tokens.select("lang", "vocabulary").where("vocabulary IS NOT NULL")
    words = stored(frequent(vocabulary.mapInArrow(lambda b, table=table: _spelled(b, parts, table), PACKED), 1, least), "words")
    levels = [words.select("lang", "key", "f")]
    for k in range(2, longest + 1):
        relation = stored(relation.mapInArrow(lambda b, k=k, table=table: _kept(b, k - 1, table), RELATION), f"occurrences-{k}", **SMALL_GROUPS)
        table = context.broadcast(bit_table(relation, k, parts, least))
        counts = relation.mapInArrow(lambda b, k=k, table=table: _counted(b, k, parts, table), PACKED)
        levels.append(stored(frequent(counts, k, least).select("lang", "key", "f"), f"phrases-{k}"))
    return _ranked(levels, words, sizes, top)


def _ranked(levels: list[DataFrame], words: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    known = reduce(DataFrame.union, levels)
    phrases = reduce(DataFrame.union, levels[1:]).select("lang", "key", F.col("f").alias("a"), F.expr("length(key) div 8").alias("size"))
    # A phrase that lies within a longer one just as often also does so within one that is a word longer.
    parts = F.explode(F.expr("array(substring(key, 1, 8 * (size - 1)), substring(key, 9))")).alias("key")
    longer = phrases.where("size > 2").select("lang", parts, "a").groupBy("lang", "key").agg(F.max("a").alias("within"))
    phrases = phrases.join(longer, ["lang", "key"], "left").where("within IS NULL OR within < a")
    cuts = phrases.select("lang", "key", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("substring(key, 1, 8 * cut)"), "right": F.expr("substring(key, 8 * cut + 1)")})
    side = lambda key, f: known.select("lang", F.col("key").alias(key), F.col("f").alias(f))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(sizes, "lang")
    exact = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    score = F.expr(f"CAST(1000 * {exact('a')} AS DECIMAL(38, 0)) * n div ({exact('l')} * {exact('r')})")
    best = cuts.groupBy("lang", "key", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("c"))
    # Only phrases that can still be among the first get their words back.
    order = [F.col("c.score").desc(), F.col("a").desc()]
    first = best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    single = first.select("lang", F.col("key").alias("phrase_key"), F.posexplode(F.expr("transform(sequence(0, length(key) div 8 - 1), i -> substring(key, 8 * i + 1, 8))")).alias("i", "key"))
    spelled = single.join(words.select("lang", "key", "text"), ["lang", "key"]).groupBy("lang", "phrase_key").agg(F.array_sort(F.collect_list(F.struct("i", "text"))).alias("w"))
    phrase = F.array_join(F.transform("w", lambda w: F.decode(w["text"], "UTF-8")), " ").alias("phrase")
    named = first.join(spelled.select("lang", F.col("phrase_key").alias("key"), phrase), ["lang", "key"])
    ranks = Window.partitionBy("lang").orderBy(*order, "phrase")
    ranked = named.withColumn("rank", F.row_number().over(ranks).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "c.l", "c.r", "n", "c.score")
