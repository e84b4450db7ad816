"""Near copies among documents: a join of MinHash signatures by their coordinates.

Documents are sets of word shingles. A MinHash is the smallest value of a hash function
over the set; two sets share it with their Jaccard similarity as the chance. Each of a
signature's ``coordinates`` combines two of these, so unlike documents hardly ever agree
in one. Every document is posted under its
(coordinate, value) pairs. A pair of documents must agree in at least ``matches``
coordinates, so it is enough to post a document under its rarest pairs (the prefix)
and to skip all it has in common with many. Pairs found are confirmed on full sets.

Documents that share a long passage but are not similar meet in many lists. They are told
apart by their rarest shingles: sets that are similar enough have one of these in common.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.components import connected_groups, links_in_lists
from casecurve.llm.hashing import WordHasher, as_bytes, in_chunks, mix
from casecurve.llm.storage import stored

_U = np.uint64
_STEP = _U(0xD6E8FEB86659FD93)


def least_matches(coordinates: int, chance: float, missed: float = 1e-6) -> int:
    """The most matches to ask for, at this chance of each, so that a pair is missed less often than ``missed``."""
    below = 0.0
    for k in range(coordinates + 1):
        below += math.comb(coordinates, k) * chance**k * (1 - chance) ** (coordinates - k)
        if below > missed:
            return max(k, 1)
    return coordinates


def shingle_sets(texts: list[bytes], words: int, hasher: WordHasher) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes.

    A text of fewer than ``words`` words has its whole sequence as one shingle; a
    text without words has none.
    """
    found = hasher.words(texts)
    hashes, counts = found.hashes, found.counts
    runs = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        runs = runs * _STEP + hashes[k : k + len(runs)]
    runs = mix(runs)
    out, at = [], 0
    for n in counts.tolist():
        if n >= words:
            out.append(np.unique(runs[at : at + n - words + 1]))
        else:
            whole = n
            for h in hashes[at : at + n].tolist():
                whole = (whole * int(_STEP) + h) % (1 << 64)
            out.append(mix(np.array([whole] if n else [], dtype=np.uint64)))
        at += n
    return out


def _sketches(batches, words: int, coordinates: int):
    import pyarrow as pa

    hasher = WordHasher()
    flips, factors = mix(np.arange(1, 4 * coordinates + 1, dtype=np.uint64)).reshape(2, coordinates, 2)
    factors = factors | _U(1)
    for batch in batches:
        texts = as_bytes(batch.column(1))
        for part in in_chunks(texts):
            sets = shingle_sets(texts[part], words, hasher)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            signatures = np.zeros((len(sets), coordinates), dtype=np.uint32)
            prints = np.zeros((2, len(sets)), dtype=np.uint64)
            if len(full):
                joined = np.concatenate([sets[i] for i in full])
                starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                for k in range(coordinates):
                    least = [np.minimum.reduceat((joined ^ f) * g, starts) for f, g in zip(flips[k], factors[k])]
                    signatures[full, k] = mix(least[0] * _STEP + least[1]) >> _U(32)
                prints[0, full] = np.add.reduceat(joined, starts)
                prints[1, full] = np.add.reduceat(mix(joined ^ _STEP), starts)
            flat = pa.array(signatures.view(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(part.start, part.stop - part.start),
                    pa.array(sizes, pa.int64()),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * coordinates, flat),
                ],
                ["id", "n", "set_a", "set_b", "signature"],
            )


def _sets(batches, words: int):
    import pyarrow as pa

    hasher = WordHasher()
    for batch in batches:
        texts = as_bytes(batch.column(1))
        for part in in_chunks(texts):
            sets = [s.tobytes() for s in shingle_sets(texts[part], words, hasher)]
            ids = batch.column(0).slice(part.start, part.stop - part.start)
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], ["node", "shingles"])


def _shingles(batches):
    """One row for each shingle of a set."""
    import pyarrow as pa

    for batch in batches:
        sets = [np.frombuffer(s.as_buffer(), dtype=np.int64) for s in batch.column("shingles")]
        for part in in_chunks(sets):
            sizes = [len(s) for s in sets[part]]
            rows = pa.array(np.repeat(np.arange(part.start, part.stop), sizes))
            others = [batch.column(c).take(rows) for c in ("node", "component", "set")]
            columns = [*others, pa.array(np.repeat(sizes, sizes), pa.int64()), pa.array(np.concatenate(sets[part]))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "component", "set", "n", "token"])


def _similar(batches, percent: int):
    import pyarrow as pa

    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (a, b))
            both = np.concatenate((x, y))
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= percent * (len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    coordinates: int = 32,
) -> DataFrame:
    """Group the documents that are linked by a Jaccard similarity of ``percent`` or more.

    Returns a row per document: ``id``, ``n_shingles`` (its distinct shingles),
    ``component_id`` (the smallest id it is linked with, directly or through others,
    itself included) and ``kept`` (whether it is that smallest one). Ids are integers.

    Documents without words, or with a null text, are linked with nothing. Documents
    with equal sets are linked and count as one while pairs are searched, so a group of
    copies costs no more than its number of rows. A row without an id takes no part: its
    component is null and it is kept. Rows that share an id count as one document with
    several texts. Other columns play no role, whatever their names.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = stored(
        rows.mapInArrow(
            lambda batches: _sketches(batches, words, coordinates),
            "id long, n long, set_a long, set_b long, signature array<int>",
        ),
        "sketches",
    )
    some = sketches.where("n > 0 AND id IS NOT NULL")
    classes = stored(some.groupBy("set_a", "set_b").agg(F.min("id").alias("node")), "classes")
    links = _links(rows, some, classes, words, percent, coordinates)
    groups = connected_groups(links)
    classes = classes.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    found = sketches.select("id", "n", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return found.select(
        "id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def _postings(sketches: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """Each document's rarest (coordinate, value) pairs that others share: ``token``, ``node``, ``n``."""
    token = F.expr("shiftleft(CAST(pos AS BIGINT), 32) | (CAST(value AS BIGINT) & 4294967295)")
    tokens = sketches.select("node", "n", F.posexplode("signature").alias("pos", "value")).select(token.alias("token"), "node", "n")
    shared = tokens.groupBy("token").agg(F.count("*").alias("seen")).where("seen > 1")
    listed = (
        tokens.join(shared, "token")
        .groupBy("node", "n")
        .agg(F.array_sort(F.collect_list(F.struct("seen", "token"))).alias("tokens"))
        .where(F.size("tokens") >= matches)
    )
    # Pairs that nobody shares are the rarest and take the first places of the prefix.
    places = F.lit(1 - matches) + F.size("tokens")
    return listed.select(F.explode(F.slice("tokens", F.lit(1), places)).alias("t"), "node", "n").select("t.token", "node", "n")


def similar_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes from different components, all those whose sets are similar among them.

    ``sets`` has a ``node``, its ``component`` and its ``shingles``. All sets are put in the same order,
    rarest shingles first. Behind the first shingle that two similar sets share, both must have
    room for all others they share. So it lies near the start of both, nearer in the smaller set.
    """
    named = sets.select("node", "component", F.xxhash64("shingles").alias("set"), "shingles")
    shingles = named.mapInArrow(_shingles, "node long, component long, set long, n long, token long")
    shingles = stored(shingles, "shingles")
    shared = shingles.groupBy("token").agg(F.count("*").alias("seen")).where("seen > 1")
    # Shingles that no other set has take the first places, so only the number of shared ones counts.
    listed = shingles.join(shared, "token").groupBy("node", "component", "set", "n").agg(F.array_sort(F.collect_set(F.struct("seen", "token"))).alias("tokens"))
    placed = listed.select("node", "component", "n", F.size("tokens").alias("size"), F.posexplode("tokens").alias("place", "t"))
    placed = placed.select("node", "component", "n", F.expr("size - place").alias("room"), "t.token").where(f"100 * room >= {percent} * n")
    placed = stored(placed, "rare-shingles")
    small = placed.where(f"{100 + percent} * room >= {2 * percent} * n")
    small = small.select("token", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "n", "room")))
    room = f"{100 + percent} * least(room, room_b) >= {percent} * (n + n_b)"
    pairs = placed.join(small, "token").where(f"component <> component_b AND n >= n_b AND {room}")
    return pairs.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()


def _links(rows, sketches, classes, words, percent, coordinates) -> DataFrame:
    """Confirmed links between classes of equal sets, enough of them to connect all that belongs together."""
    matches = least_matches(coordinates, (percent / 100) ** 2)
    nodes = sketches.join(classes.select("set_a", "set_b", F.col("node").alias("id")), ["set_a", "set_b", "id"], "left_semi")
    nodes = nodes.select(F.col("id").alias("node"), "n", "signature")
    postings = stored(_postings(nodes, coordinates, matches), "postings")
    active = postings.select("node").distinct()
    signatures = stored(nodes.select("node", "signature").join(active, "node", "left_semi"), "signatures")
    texts = rows.select(F.col("id").alias("node"), "text").join(active, "node", "left_semi")
    sets = stored(texts.mapInArrow(lambda batches: _sets(batches, words), "node long, shingles binary"), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs that agree in enough coordinates and whose full sets are similar."""
        side = lambda table, column, c: table.select(F.col("node").alias(c), F.col(column).alias(f"{column}_{c}"))
        for c in "ab":
            pairs = pairs.join(side(signatures, "signature", c), c)
        equal = F.zip_with("signature_a", "signature_b", lambda x, y: x == y)
        pairs = pairs.where(F.size(F.filter(equal, lambda x: x)) >= matches).select("a", "b").distinct()
        for c in "ba":
            pairs = pairs.join(side(sets, "shingles", c), c)
        pairs = pairs.select("a", "b", "shingles_a", "shingles_b")
        return pairs.mapInArrow(lambda batches: _similar(batches, percent), "a long, b long")

    alike = lambda a, b: f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"
    candidates = lambda apart: similar_candidates(sets.join(apart, "node"), percent)
    return links_in_lists(postings.select("token", "node", F.struct("n").alias("info")), alike, confirmed, candidates=candidates)
