"""Pack tokenised documents, in order, into sequences of a fixed length.

Where each sequence ends is chosen by dynamic programming over the documents' order.
A sequence may end after a document, after a sentence or, at a higher price, inside
one; the programme minimises padding plus these prices. The best start for an end
lies in a sliding window, whose minimum a monotone queue keeps at hand, so the cost
is linear in the number of possible ends.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.hashing import WordHasher, as_bytes, in_chunks

SENTENCE_ENDS = (".</w>", "!</w>", "?</w>")
#: Tokens of padding that a cut is worth: after a sentence, and inside one.
SENTENCE_PRICE, INSIDE_PRICE = 1, 4
COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Token ids of texts, by way of a memory of words.

    The tokenizer never joins characters across white space, so a text's ids are its
    words' ids in order, and every word needs encoding only once. Words of Latin letters
    with punctuation behind them go straight to the tokenizer's merges, piece by piece;
    all others go through the whole tokenizer.
    """

    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, tokenizer: str, most: int = 1_500_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.most = Tokenizer.from_str(tokenizer), most
        self.hasher = WordHasher()
        self._forget()
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def _forget(self) -> None:
        """Start with no words. Known ones are kept in arrays, which take a tenth of the room of a dict."""
        self.known = np.zeros(0, dtype=np.uint64)
        self.starts, self.sizes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
        #: The ids of all known words; the first place is for the id behind a text.
        self.store = np.zeros(1, dtype=np.uint32)
        self.pieces: dict[str, bytes] = {"": b""}

    def _piece(self, text: str) -> bytes:
        if (found := self.pieces.get(text)) is None:
            tokens = self.tokenizer.model.tokenize(text if text.isascii() else text.translate(self.letters))
            found = self.pieces[text] = array("I", [t.id for t in tokens]).tobytes()
        return found

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if plain := self.PLAIN.fullmatch(text):
            return self._piece(plain[1].lower()) + self._piece(plain[2])
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, texts: list[bytes], end: int) -> list[bytes]:
        """Unsigned 32-bit ids of each text, and ``end`` behind them."""
        if len(self.known) > self.most:
            self._forget()
        if len(self.pieces) > self.most // 16:
            self.pieces = {"": b""}
        words = self.hasher.words(texts)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        joined = b" ".join(texts)
        found = [self._word(joined[a:b]) for a, b in zip(words.first[first[new]].tolist(), words.last[first[new]].tolist())]
        sizes = np.array([len(f) // 4 for f in found], dtype=np.int32)
        places = np.searchsorted(self.known, distinct[new])
        self.starts = np.insert(self.starts, places, len(self.store) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, places, sizes)
        self.known = np.insert(self.known, places, distinct[new])
        self.store = np.concatenate((self.store, np.frombuffer(b"".join(found), dtype=np.uint32)))
        self.store[0] = end
        places = np.searchsorted(self.known, distinct)
        starts, sizes = np.append(self.starts[places], 0), np.append(self.sizes[places], 1)
        which = np.insert(which, np.cumsum(words.counts), len(distinct))
        lengths = sizes[which]
        stops = np.cumsum(lengths)
        at = np.repeat(starts[which] - stops + lengths, lengths)
        at += np.arange(len(at))
        raw = self.store[at].astype("<u4", copy=False).tobytes()
        edges = (4 * stops[np.cumsum(words.counts + 1) - 1]).tolist()
        out = [raw[a:b] for a, b in zip([0, *edges], edges)]
        for i, text in enumerate(texts):
            if b"<|" in text:  # may hold a special token, which is matched by case
                ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
                out[i] = array("I", [*ids, end]).tobytes()
        return out


def best_ends(places: list[int], prices: list[int], length: int) -> list[int]:
    """For each possible end, the index of the best end before it (``places[0]`` is the start of all).

    Neighbouring places lie at most ``length`` apart.
    """
    before, worth, queue = [0] * len(places), [0] * len(places), deque([0])
    for j in range(1, len(places)):
        place = places[j]
        while place - places[queue[0]] > length:
            queue.popleft()
        before[j] = i = queue[0]
        worth[j] = w = worth[i] + length + prices[j]
        while queue and worth[queue[-1]] >= w:
            queue.pop()
        queue.append(j)
    # The rest after the last end goes on in the next sequence.
    last = min((j for j in range(len(places)) if places[-1] - places[j] < length), key=lambda j: (worth[j], -j))
    out = []
    while last:
        out.append(places[last])
        last = before[last]
    return out[::-1]


def possible_ends(ids: np.ndarray, document_ends: np.ndarray, stops: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Places where a sequence may end, from 0 on, and their prices."""
    sentences = np.flatnonzero(np.isin(ids, stops)) + 1
    natural = np.union1d(np.concatenate(([0], sentences)), document_ends)
    gaps = np.diff(natural)
    wide = np.flatnonzero(gaps > length // 128)
    inside = [np.arange(natural[i] + length // 128, natural[i + 1], length // 128) for i in wide]
    places = np.union1d(natural, np.concatenate(inside)) if inside else natural
    prices = np.full(len(places), INSIDE_PRICE)
    prices[np.searchsorted(places, sentences)] = SENTENCE_PRICE
    prices[np.searchsorted(places, document_ends)] = 0
    return places.tolist(), prices.tolist()


def last_ends(rest: int, length: int) -> list[int]:
    """Ends for the last tokens: one padded sequence, or powers of two, which need no padding."""
    if length - rest <= INSIDE_PRICE * rest.bit_count():
        return [rest]
    sizes = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    return np.cumsum(sizes).tolist()


class Packer:
    """Collects documents' ids and emits packed pieces, a buffer at a time."""

    def __init__(self, stops: np.ndarray, length: int, first_sequence: int, most: int = 1 << 20):
        self.stops, self.length, self.sequence, self.most = stops, length, first_sequence, most
        # Of each waiting document: its id, how many of its ids are packed, the rest.
        self.waiting: list[tuple[int | None, int, bytes]] = []
        self.size = 0

    def add(self, doc_id, ids: bytes):
        self.waiting.append((doc_id, 0, ids))
        self.size += len(ids) // 4
        if self.size >= self.most:
            yield self._pack(False)

    def close(self):
        if self.size:
            yield self._pack(True)

    def _pack(self, last: bool) -> dict:
        raw = b"".join(ids for _, _, ids in self.waiting)
        ids = np.frombuffer(raw, dtype="<u4")
        ends = np.cumsum([len(x) // 4 for _, _, x in self.waiting])
        cuts = best_ends(*possible_ends(ids, ends, self.stops, self.length), self.length)
        done = cuts[-1] if cuts else 0
        if last and done < len(ids):
            cuts += [done + x for x in last_ends(len(ids) - done, self.length)]
            done = len(ids)
        cuts = np.array(cuts, dtype=np.int64)
        edges = np.union1d(np.concatenate(([0], cuts)), ends[ends < done])
        first, stop = edges[:-1], edges[1:]
        document = np.searchsorted(ends, first, side="right")
        sequence = np.searchsorted(cuts, first, side="right")
        starts = np.concatenate(([0], ends[:-1]))
        packed = np.array([p for _, p, _ in self.waiting], dtype=np.int64)
        total = packed + np.diff(np.concatenate(([0], ends)))
        out = {
            "doc_id": [self.waiting[d][0] for d in document.tolist()],
            "start": first - starts[document] + packed[document],
            "length": stop - first,
            "ids": [raw[4 * a : 4 * b] for a, b in zip(first.tolist(), stop.tolist())],
            "doc_tokens": total[document],
            "sequence_id": sequence + self.sequence,
            "offset": first - np.concatenate(([0], cuts))[sequence],
        }
        self.sequence += len(cuts)
        left = int(np.searchsorted(ends, done, side="right"))
        kept = self.waiting[left:]
        if kept and done > starts[left]:
            doc_id, p, x = kept[0]
            taken = int(done - starts[left])
            kept[0] = (doc_id, p + taken, x[4 * taken :])
        self.waiting, self.size = kept, len(ids) - done
        return out


def _pieces(batches, tokenizer: str, end_id: int, length: int):
    import pyarrow as pa
    from pyspark import TaskContext

    encoder = WordEncoder(tokenizer)
    stops = np.array([i for s in SENTENCE_ENDS if (i := encoder.tokenizer.token_to_id(s)) is not None], dtype="<u4")
    packer = Packer(stops, length, TaskContext.get().partitionId() << 33)
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    table = lambda x: pa.RecordBatch.from_arrays([pa.array(x[n], k) for n, k in zip(names, kinds)], names)
    for batch in batches:
        texts, ids = as_bytes(batch.column(1)), batch.column(0).to_pylist()
        for part in in_chunks(texts):
            for doc_id, encoded in zip(ids[part], encoder.ids(texts[part], end_id)):
                yield from map(table, packer.add(doc_id, encoded))
    yield from map(table, packer.close())


def packed_sequences(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 1,
    length: int = 2048,
) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``length`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. A document is its text's ids and ``end_id``.

    Each partition is packed in its own order, in buffers of bounded size, and only its
    last tokens can need padding for want of more. Null and empty texts are documents of
    one id. Null and repeated ids are kept as they are, each row a document of its own.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer = f.read()
    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return rows.mapInArrow(lambda batches: _pieces(batches, tokenizer, end_id, length), COLUMNS)
