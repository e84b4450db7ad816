"""Score texts with a bigram model smoothed by deleted interpolation.

A word's probability mixes three estimates: its share after the word before it, its
share of all words, and an equal share of the vocabulary. How much each counts depends
on how often the word before was seen. These weights are learned by expectation
maximisation on a held-out part of the training documents, whose own counts are taken
out (deleted) for this.

Documents are handled in batches of a few megabytes. A batch asks for the counts of its
distinct words and pairs; the questions are dealt into buckets by hash, each bucket adds
up the counts of all batches and answers. So what is shuffled are arrays of distinct
hashes, not tokens, and no count table has to fit anywhere as a whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.hashing import WordHasher, as_bytes, in_chunks, mix
from casecurve.llm.storage import stored

END = 1
_U = np.uint64
#: What a batch holds: its documents, how many tokens each has, the tokens as places in the vocabulary.
BATCH = "batch long, role int, ids array<long>, lengths array<int>, tokens binary, vocabulary binary"
TEST, HELD_OUT, TRAIN = 0, 1, 2
#: Each batch asks every bucket, so their number has an end; from there on buckets grow.
MOST_BUCKETS = 4096
#: Tokens scored at a time.
SCORED = 1 << 16


def _batches(batches, size: int):
    import pyarrow as pa
    from pyspark import TaskContext

    hasher, number = WordHasher(), TaskContext.get().partitionId() << 32
    waiting = {TEST: ([], []), HELD_OUT: ([], []), TRAIN: ([], [])}

    def row(role: int):
        nonlocal number
        ids, texts = waiting[role]
        waiting[role] = ([], [])
        number += 1
        # Hashing takes many times a text's size, so it gets a part of the batch at a time.
        parts = [hasher.words(texts[part])[:2] for part in in_chunks(texts)]
        hashes, counts = (np.concatenate(p) for p in zip(*parts))
        vocabulary, places = np.unique(hashes, return_inverse=True)
        places = np.insert(places, np.cumsum(counts), len(vocabulary)).astype(np.uint16 if len(vocabulary) < 1 << 16 else np.int32)
        vocabulary = np.append(vocabulary, _U(END))
        columns = [[number], [role], [ids], [(counts + 1).tolist()], [places.tobytes()], [vocabulary.tobytes()]]
        kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        names = ["batch", "role", "ids", "lengths", "tokens", "vocabulary"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    held = dict.fromkeys(waiting, 0)
    for batch in batches:
        texts, ids, roles = as_bytes(batch.column(1)), batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for doc_id, text, role in zip(ids, texts, roles):
            waiting[role][0].append(doc_id)
            waiting[role][1].append(text)
            held[role] += len(text) + 1
            if held[role] >= size:
                yield row(role)
                held[role] = 0
    for role in waiting:
        if waiting[role][0]:
            yield row(role)


def _each_row(batches):
    """Rows one by one: each holds some megabytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


class Batch:
    """One batch's distinct words and pairs of words."""

    def __init__(self, lengths, tokens: bytes, vocabulary: bytes):
        self.words = np.frombuffer(vocabulary, dtype=np.uint64)
        self.lengths = np.asarray(lengths, dtype=np.int64)
        # Places take 16 bits each where the vocabulary is small enough.
        self.tokens = np.frombuffer(tokens, dtype=np.uint16 if len(tokens) == 2 * self.lengths.sum() else np.int32)
        # A document starts as if behind the end of another one.
        before = np.empty_like(self.tokens)
        before[0], before[1:] = len(self.words) - 1, self.tokens[:-1]
        self.before = before
        pairs = before.astype(np.int64)
        pairs *= len(self.words)
        pairs += self.tokens
        self.pairs, pair = np.unique(pairs, return_inverse=True)
        self.pair = pair.astype(np.int32)

    def questions(self, buckets: int):
        """For single words and for pairs: the keys in order of buckets, their order, bucket edges and own counts."""
        first, second = np.divmod(self.pairs, len(self.words))
        pair_hashes = mix(self.words[first] * _U(0xD6E8FEB86659FD93) + self.words[second])
        for hashes, which in ((self.words, self.tokens), (pair_hashes, self.pair)):
            bucket = (mix(hashes) >> _U(34)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            counts = np.bincount(which, minlength=len(hashes)).astype(np.int32)
            yield hashes[order], order, edges, counts[order]


def _questions(batches, buckets: int):
    import pyarrow as pa

    names = ["slot", "batch", "role", "keys", "counts"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    for r in _each_row(batches):
        batch, out = Batch(r["lengths"], r["tokens"], r["vocabulary"]), []
        for pairs, (keys, _, edges, counts) in enumerate(batch.questions(buckets)):
            # Within a bucket of a few megabytes of text, half the hash is enough to tell pairs apart.
            keys = keys.astype(np.uint32) if pairs and buckets < MOST_BUCKETS else keys
            for b, (i, j) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
                if i < j:
                    out.append((2 * b + pairs, r["batch"], r["role"], keys[i:j].tobytes(), counts[i:j].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def packed(counts: np.ndarray) -> bytes:
    """Counts in 32 bits each, or in 64 where one of them needs more."""
    return counts.astype(np.int32 if counts.max(initial=0) < 1 << 31 else np.int64).tobytes()


def unpacked(counts: bytes, n: int) -> np.ndarray:
    """The ``n`` counts that were packed."""
    return np.frombuffer(counts, dtype=np.int64 if len(counts) == 8 * n else np.int32)


def _answers(table, buckets: int):
    """Add up one bucket: how often training and held-out documents have each key."""
    import pyarrow as pa

    slot = table.column("slot")[0].as_py()
    keys = [np.frombuffer(k, dtype=np.uint32 if slot % 2 and buckets < MOST_BUCKETS else np.uint64) for k in table.column("keys").to_pylist()]
    sizes = np.cumsum([0, *map(len, keys)])
    known, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([np.frombuffer(c, dtype=np.int32) for c in table.column("counts").to_pylist()])
    role = np.repeat(table.column("role").to_numpy(), np.diff(sizes))
    seen = np.bincount(which, counts * (role != TEST), len(known)).astype(np.int64)
    held = np.bincount(which, counts * (role == HELD_OUT), len(known)).astype(np.int64)
    cut = lambda values: [packed(values[which[i:j]]) for i, j in zip(sizes[:-1].tolist(), sizes[1:].tolist())]
    first = np.zeros(len(keys), dtype=np.int64)
    total = lambda x: pa.array(np.concatenate(([int(x)], first[1:])))
    # Only held-out documents take their own counts out.
    own = [x if r == HELD_OUT else b"" for x, r in zip(cut(held), table.column("role").to_pylist())]
    return pa.table(
        {
            "slot": table.column("slot"),
            "batch": table.column("batch"),
            "role": table.column("role"),
            "seen": pa.array(cut(seen), pa.binary()),
            "held": pa.array(own, pa.binary()),
            "distinct": total(np.count_nonzero(seen)),
            "tokens": total(seen.sum()),
            "held_tokens": total(held.sum()),
        }
    )


def _counted(row: dict, batch: Batch, buckets: int, *names: str):
    """A batch's counts of words and of pairs, in all training documents (``seen``) or in held-out ones (``held``)."""
    answers = sorted(row["answers"], key=lambda a: a["slot"])
    for pairs, (keys, order, edges, _) in enumerate(batch.questions(buckets)):
        asked = np.diff(edges).tolist()
        for name in names:
            values = np.empty(len(keys), dtype=np.int64)
            values[order] = np.concatenate([unpacked(a[name], asked[a["slot"] // 2]) for a in answers if a["slot"] % 2 == pairs])
            yield values


def shares(batch: Batch, words: np.ndarray, pairs: np.ndarray, total: int, distinct: int, part: slice = slice(None)):
    """Per token (of a ``part`` of them): the class of the word before it, and the three estimates."""
    before = words[batch.before[part]]
    level = np.log2(before + 1).astype(np.int64)
    after = np.where(before > 0, pairs[batch.pair[part]] / np.maximum(before, 1), 0)
    return level, after, words[batch.tokens[part]] / max(total, 1), 1 / (distinct + 1)


def _histogram(batches, buckets: int, total: int, distinct: int):
    """How often held-out tokens have which estimates, on a fine logarithmic grid."""
    import pyarrow as pa

    for r in _each_row(batches):
        batch = Batch(r["lengths"], r["tokens"], r["vocabulary"])
        seen, held, seen_pairs, held_pairs = _counted(r, batch, buckets, "seen", "held")
        level, after, alone, equal = shares(batch, seen - held, seen_pairs - held_pairs, total, distinct)
        cell = lambda p: np.round(8 * np.log2(1 + p / equal)).astype(np.int64)
        cells, n = np.unique(np.stack((level, cell(after), cell(alone))), axis=1, return_counts=True)
        yield pa.RecordBatch.from_arrays([*map(pa.array, cells), pa.array(n)], ["level", "after", "alone", "n"])


def mixture_weights(cells: list[tuple], levels: int = 64, rounds: int = 100) -> np.ndarray:
    """Weights of the three estimates for each class of contexts, by expectation maximisation.

    ``cells`` are (class, two estimates on the grid, tokens). Classes start from the
    weights of all together, and these count as a few tokens of each. Class 0 has the
    contexts never seen, after which the first estimate is 0: it gets no weight there.
    """
    level, after, alone, n = np.array(cells or [(0, 0, 0, 1)], dtype=np.int64).T
    p = np.stack((2 ** (after / 8) - 1, 2 ** (alone / 8) - 1, np.ones(len(n))), axis=1)
    overall = np.full(3, 1 / 3)
    for _ in range(rounds):
        part = p * overall
        overall = (part / part.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
    weights = np.tile(overall, (levels, 1))
    for _ in range(rounds):
        part = p * weights[level]
        part *= (n / part.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(level, part[:, k], levels) for k in range(3)], axis=1) + 10 * overall + 1e-3
        sums[0, 0] = 0
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _scores(batches, buckets: int, total: int, distinct: int, weights: np.ndarray):
    import pyarrow as pa

    for r in _each_row(batches):
        batch = Batch(r["lengths"], r["tokens"], r["vocabulary"])
        seen, seen_pairs = _counted(r, batch, buckets, "seen")
        edges = np.append(0, np.cumsum(batch.lengths))
        # The estimates take many times the room of the tokens, so some documents are scored at a time.
        firsts = np.unique(np.append(np.searchsorted(edges, np.arange(0, edges[-1], SCORED)), len(batch.lengths))).tolist()
        for i, j in zip(firsts[:-1], firsts[1:]):
            part, starts = slice(edges[i], edges[j]), edges[i:j] - edges[i]
            level, after, alone, equal = shares(batch, seen, seen_pairs, total, distinct, part)
            w = weights[level]
            add = lambda x: pa.array(np.add.reduceat(x, starts))
            known = seen[batch.tokens[part]]
            columns = [
                pa.array(r["ids"][i:j], pa.int64()),
                pa.array(np.full(j - i, r["role"] == TEST)),
                pa.array(batch.lengths[i:j]),
                add((known > 0).astype(np.int64)),
                pa.array(np.full(j - i, total)),
                add(np.log10((known + 1) / (total + distinct + 1))),
                add(np.log10(w[:, 0] * after + w[:, 1] * alone + w[:, 2] * equal)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCORES.split(", ")])


SCORES = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def model_scores(
    documents: DataFrame,
    test: str,
    held_out: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    batch_bytes: int = 1 << 22,
) -> DataFrame:
    """Score all documents with a model of those for which the SQL condition ``test`` doesn't hold.

    The training documents for which ``held_out`` holds also tune the mixture. Both
    conditions may use the column ``id``; null counts as false.

    Returns per document: ``id``, ``held_out`` (whether ``test`` holds), ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (from single words with one added to every count) and ``score``, both as log10 of the
    text's probability. A null text is an empty one: its only token is the end. Null and
    repeated ids are kept as they are.
    """
    role = F.expr(f"CASE WHEN {test} THEN {TEST} WHEN {held_out} THEN {HELD_OUT} ELSE {TRAIN} END")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.select("id", "text", role.alias("role"))
    batches = stored(rows.mapInArrow(lambda b: _batches(b, batch_bytes), BATCH), "batches")
    buckets = min(max(batches.count() // 3, 8), MOST_BUCKETS)
    questions = batches.mapInArrow(lambda b: _questions(b, buckets), "slot long, batch long, role int, keys binary, counts binary")
    answers = stored(
        questions.groupBy("slot").applyInArrow(
            lambda table: _answers(table, buckets), "slot long, batch long, role int, seen binary, held binary, distinct long, tokens long, held_tokens long"
        ),
        "answers",
    )
    sums = answers.where("slot % 2 = 0").agg(F.sum("distinct"), F.sum("tokens"), F.sum("held_tokens")).first()
    distinct, total, held_total = (x or 0 for x in sums)

    def counted(condition: str, *columns: str) -> DataFrame:
        """Batches with the answers to their questions."""
        gathered = answers.where(condition).groupBy("batch").agg(F.collect_list(F.struct("slot", *columns)).alias("answers"))
        return batches.where(condition).join(gathered, "batch")

    cells = counted(f"role = {HELD_OUT}", "seen", "held").mapInArrow(
        lambda b: _histogram(b, buckets, total - held_total, distinct), "level long, after long, alone long, n long"
    )
    cells = cells.groupBy("level", "after", "alone").agg(F.sum("n")).collect()
    weights = mixture_weights([tuple(c) for c in cells])
    return counted("true", "seen").mapInArrow(lambda b: _scores(b, buckets, total, distinct, weights), SCORES)
