"""Toxic spans and document scores from a linear-chain conditional random field.

Every word carries a hidden tag, clean or toxic, that depends on the word, on its
first letters and on the tag before it. Labels are known for whole documents only, so
the words to learn from are tagged first: in toxic documents those that many toxic and
hardly any clean documents use. Forward-backward sums give each word's probability of
being toxic. A document's score rises with that of its most toxic word.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casecurve.llm.hashing import WordHasher, as_bytes, in_chunks, mix
from casecurve.llm.near_duplicates import shingle_sets

NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
PREFIXES = (4, 5, 6)


def along(m: np.ndarray) -> np.ndarray:
    """States v[t] = m[t] @ v[t-1], each scaled to sum 1, for a long chain of 2x2 matrices.

    The chain is cut into about as many runs as each has steps. All runs go on at the
    same time: once to find what each does to its first state, then with that state.
    """
    n = len(m)
    steps = max(int(n**0.5), 1)
    runs = -(-n // steps)
    m = np.concatenate((m, np.broadcast_to(np.eye(2), (runs * steps - n, 2, 2))))
    a, b, c, d = (np.ascontiguousarray(m[:, i, j].reshape(runs, steps).T) for i in (0, 1) for j in (0, 1))
    p, q, r, s = np.ones(runs), np.zeros(runs), np.zeros(runs), np.ones(runs)
    for t in range(steps):
        p, q, r, s = a[t] * p + b[t] * r, a[t] * q + b[t] * s, c[t] * p + d[t] * r, c[t] * q + d[t] * s
        total = p + q + r + s
        p, q, r, s = p / total, q / total, r / total, s / total
    x, y, first = 0.5, 0.5, []
    for w in zip(p.tolist(), q.tolist(), r.tolist(), s.tolist()):
        first.append(x)
        x, y = w[0] * x + w[1] * y, w[2] * x + w[3] * y
        x, y = x / (x + y), y / (x + y)
    x, out = np.array(first), np.empty((steps, runs))
    y = 1 - x
    for t in range(steps):
        x, y = a[t] * x + b[t] * y, c[t] * x + d[t] * y
        total = x + y
        x, y = x / total, y / total
        out[t] = y
    y = out.T.ravel()[:n]
    return np.stack((1 - y, y), axis=1)


@dataclass
class Tagger:
    """Weights: of features (by their hash), of the toxic tag alone, and of pairs of tags."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    pairs: np.ndarray
    #: Document score from the log-odds of its most toxic word: slope and intercept.
    slope: float = 1.0
    intercept: float = 0.0

    def places(self, features: np.ndarray) -> np.ndarray:
        """Each feature's place among the known ones, or the last place (weight 0)."""
        at = np.minimum(np.searchsorted(self.keys, features), len(self.keys) - 1)
        return np.where(self.keys[at] == features, at, len(self.keys))

    def marginals(self, places: np.ndarray, starts: np.ndarray, with_pairs: bool = False):
        """Each word's probability of the toxic tag; ``starts`` are the documents' first words."""
        n = len(places)
        gain = np.exp(np.clip(np.append(self.weights, 0.0)[places].sum(axis=1) + self.bias, -30, 30))
        w = np.exp(self.pairs)
        ahead = np.empty((n, 2, 2))
        ahead[:, 0, 0], ahead[:, 0, 1], ahead[:, 1, 0], ahead[:, 1, 1] = w[0, 0], w[1, 0], w[0, 1] * gain, w[1, 1] * gain
        ahead[starts, 0, :], ahead[starts, 1, :] = 1, gain[starts, None]
        forward = along(ahead)
        back = np.empty((n, 2, 2))
        back[:, 0, 0], back[:, 0, 1], back[:, 1, 0], back[:, 1, 1] = w[0, 0], w[0, 1] * gain, w[1, 0], w[1, 1] * gain
        back[starts] = 1
        # A word's backward state comes from the word behind it.
        backward = np.empty((n, 2))
        backward[-1] = 0.5
        backward[:-1] = along(back[:0:-1])[::-1]
        both = forward * backward
        toxic = both[:, 1] / both.sum(axis=1)
        if not with_pairs:
            return toxic
        inner = np.ones(n, dtype=bool)
        inner[starts] = False
        at = np.flatnonzero(inner)
        joint = forward[at - 1][:, :, None] * w[None] * np.stack((backward[at, 0], backward[at, 1] * gain[at]), axis=1)[:, None, :]
        return toxic, (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def features(hasher: WordHasher, texts: list[bytes]):
    words = hasher.words(texts, PREFIXES)
    salted = [words.hashes, *(p ^ np.uint64(0x9E3779B97F4A7C15 * (i + 1) % (1 << 64)) for i, p in enumerate(words.prefixes))]
    return words, np.stack(salted, axis=1)


def without_copies(texts: list[bytes], functions: int = 8) -> list[int]:
    """Indices of the texts of which no earlier one is a near copy, by MinHash over pairs of words.

    The words of a text that is copied often would look like evidence from many.
    """
    hasher, known, kept = WordHasher(), {}, []
    seeds = mix(np.arange(1, functions + 1, dtype=np.uint64))
    for i, text in enumerate(texts):
        (pairs,) = shingle_sets([text], 2, hasher)
        if not len(pairs):
            continue
        least = [(k, int(mix(pairs ^ s).min())) for k, s in enumerate(seeds)]
        earlier = Counter(known[x] for x in least if x in known)
        if not earlier or max(earlier.values()) < functions // 2:
            kept.append(i)
            for x in least:
                known.setdefault(x, i)
    return kept


def learn(texts: list[bytes], labels: list[int], rounds: int = 25) -> Tagger | None:
    """Fit a tagger to labelled documents; None unless both labels occur with words."""
    single = without_copies(texts)
    texts, labels = [texts[i] for i in single], [labels[i] for i in single]
    # A few documents at a time, here and below, so that memory stays small.
    hasher = WordHasher(NOT_LETTERS)
    some = [(w.counts, f) for w, f in (features(hasher, texts[part]) for part in in_chunks(texts))]
    counts = np.concatenate([c for c, _ in some]) if some else np.zeros(0, dtype=int)
    document = np.repeat(np.arange(len(texts)), counts)
    label = np.array(labels, dtype=bool)
    toxic_docs, clean_docs = np.count_nonzero(label), np.count_nonzero(~label)
    if not len(document) or not toxic_docs or not clean_docs or not label[document].any():
        return None
    keys = np.unique(np.concatenate([np.unique(f) for _, f in some]))
    which = np.concatenate([np.searchsorted(keys, f).astype(np.int32) for _, f in some])
    del some
    starts = np.flatnonzero(np.diff(document, prepend=-1))
    edges = np.append(starts, len(which))
    firsts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(which), 100_000)), len(starts)))
    cuts = [(edges[i], edges[j], i, j) for i, j in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
    in_toxic, in_clean = np.zeros(len(keys), dtype=int), np.zeros(len(keys), dtype=int)
    for a, b, _, _ in cuts:
        seen = np.unique(np.repeat(document[a:b], which.shape[1]) * len(keys) + which[a:b].ravel())
        toxic = label[seen // len(keys)]
        in_toxic += np.bincount(seen[toxic] % len(keys), minlength=len(keys))
        in_clean += np.bincount(seen[~toxic] % len(keys), minlength=len(keys))
    odds = np.log((in_toxic + 0.1) / (toxic_docs + 1)) - np.log((in_clean + 0.1) / (clean_docs + 1))
    # A word is tagged toxic if its use in toxic documents can't be chance, given how many
    # features are frequent enough to tell; without such words, the likeliest of each toxic document is.
    share = toxic_docs / len(texts)
    surprise = in_toxic * np.log(np.maximum(in_toxic, 1) / ((in_toxic + in_clean) * share))
    surprise += in_clean * np.log(np.maximum(in_clean, 1) / ((in_toxic + in_clean) * (1 - share)))
    sure = (odds >= 3) & (surprise >= np.log(max(np.count_nonzero(in_toxic + in_clean >= 4), 1)))
    tags = label[document] & sure[which].any(axis=1)
    for d in np.flatnonzero(label).tolist() if not tags.any() else []:
        a, b = np.searchsorted(document, [d, d + 1])
        if a < b:
            tags[a + int(np.argmax(odds[which[a:b]].max(axis=1)))] = True
    common = in_toxic + in_clean >= 2
    tagger = Tagger(keys[common], np.zeros(np.count_nonzero(common)), -3.0, np.zeros((2, 2)))
    places = np.where(common, np.cumsum(common) - 1, len(tagger.keys)).astype(np.int32)[which]
    del which
    inner = np.setdiff1d(np.arange(len(tags)), starts)
    true_pairs = np.zeros((2, 2))
    np.add.at(true_pairs, (tags[inner - 1].astype(int), tags[inner].astype(int)), 1)
    wanted = np.bincount(places[tags].ravel(), minlength=len(tagger.keys) + 1)[:-1]
    size = np.bincount(places.ravel(), minlength=len(tagger.keys) + 1)[:-1]
    squares, scale = np.full(len(tagger.keys), 1e-8), np.maximum(np.sqrt(size), 1)
    for _ in range(rounds):
        parts = [tagger.marginals(places[a:b], starts[i:j] - a, with_pairs=True) for a, b, i, j in cuts]
        toxic, pairs = np.concatenate([t for t, _ in parts]), sum(p for _, p in parts)
        expected = sum(np.bincount(column, toxic, len(tagger.keys) + 1) for column in places.T)[:-1]
        slope = (wanted - expected - 0.02 * tagger.weights) / scale
        squares += slope**2
        tagger.weights += slope / np.sqrt(squares)
        tagger.bias += 0.5 * np.log((tags.sum() + 1) / (toxic.sum() + 1))
        tagger.pairs += 0.2 * np.log((true_pairs + 1) / (pairs + 1))
        tagger.pairs -= tagger.pairs[0, 0]
    kept = np.abs(tagger.weights) > 0.02
    tagger.keys, tagger.weights = tagger.keys[kept], tagger.weights[kept]
    if not len(tagger.keys):
        return None
    places = np.append(np.where(kept, np.cumsum(kept) - 1, len(tagger.keys)), len(tagger.keys)).astype(np.int32)[places]
    top = np.concatenate([np.maximum.reduceat(tagger.marginals(places[a:b], starts[i:j] - a), starts[i:j] - a) for a, b, i, j in cuts])
    _calibrate(tagger, _log_odds(top), label[document[starts]])
    return tagger


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


def _calibrate(tagger: Tagger, x: np.ndarray, y: np.ndarray) -> None:
    """Logistic regression of the labels on each document's highest log-odds."""
    weight = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1))
    a, b = 0.2, 0.0
    for _ in range(500):
        miss = (y - 1 / (1 + np.exp(-(a * x + b)))) * weight
        a, b = min(max(a + 0.02 * float(miss @ x), 0.05), 2.0), b + 0.5 * float(miss.sum())
    tagger.slope, tagger.intercept = a, b


def _scores(batches, tagger: Tagger | None):
    import pyarrow as pa

    hasher = WordHasher(NOT_LETTERS)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])
    for batch in batches:
        texts = as_bytes(batch.column(1))
        for part in in_chunks(texts):
            some = texts[part]
            words, found = features(hasher, some)
            top, spans = np.full(len(some), 1e-9), [[] for _ in some]
            if tagger is not None and len(found):
                ends = np.cumsum(words.counts)
                starts = (ends - words.counts)[words.counts > 0]
                toxic = tagger.marginals(tagger.places(found), starts)
                top[words.counts > 0] = np.maximum.reduceat(toxic, starts)
                begins = np.cumsum([0, *(len(t) + 1 for t in some)])
                for w in np.flatnonzero(toxic >= 0.5).tolist():
                    d = int(np.searchsorted(ends, w, side="right"))
                    a, b = int(words.first[w] - begins[d]), int(words.last[w] - begins[d])
                    start = len(some[d][:a].decode("utf-8", "replace"))
                    spans[d].append((start, start + len(some[d][a:b].decode("utf-8", "replace")), float(toxic[w])))
            slope, intercept = (tagger.slope, tagger.intercept) if tagger else (1.0, 0.0)
            score = 1 / (1 + np.exp(-(slope * _log_odds(top) + intercept)))
            ids, _, *carried = (c.slice(part.start, part.stop - part.start) for c in batch.columns)
            columns = [ids, pa.array(score), pa.array(spans, pa.list_(span)), *carried]
            yield pa.RecordBatch.from_arrays(columns, ["id", "score", "spans", *batch.schema.names[2:]])


def toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample: int = 2500,
    longest: int = 20_000,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Score all documents, learning from labelled ones.

    Returns ``id``, ``score`` (0 to 1) and ``spans`` (start and end of the toxic words, in
    characters, with their probabilities) for every row. ``labels`` names the documents to
    learn from with labels 0 and 1; the tagger is fitted to at most ``sample`` documents of
    each label, chosen by a hash of the id; those of more than ``longest`` characters are passed over. A repeated id counts as toxic if any of its
    labels says so. Null and empty texts have no words and get the lowest score. Without
    labelled documents of both kinds, all documents get it. The columns ``carried`` are
    returned with each row's score, which tells rows apart whose ids are null or repeated.
    """
    key = F.col(id_column).cast("long").alias("id")
    rows = documents.select(key, F.col(text_column).cast("string").alias("text"), *carried)
    known = labels.select(key, F.col(label_column).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    picked = [known.where(f"label = {v}").orderBy(F.xxhash64("id"), "id").limit(sample) for v in (0, 1)]
    short = rows.select("id", "text").where(F.coalesce(F.char_length("text"), F.lit(0)) <= longest)
    learned = short.join(F.broadcast(picked[0].union(picked[1])), "id").collect()
    learned = sorted({(r.id, r.text or "", r.label) for r in learned})
    tagger = learn([t.encode("utf-8", "replace") for _, t, _ in learned], [y for _, _, y in learned]) if learned else None
    scored = StructType.fromDDL("id long, score double, spans array<struct<start: long, end: long, probability: double>>")
    scored = StructType([*scored.fields, *documents.select(*carried).schema.fields])
    return rows.mapInArrow(lambda batches: _scores(batches, tagger), scored)
