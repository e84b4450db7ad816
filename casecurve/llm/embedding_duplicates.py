"""Near copies among vectors, found through a graph of neighbours.

The vectors are dealt into overlapping shards by their nearest cluster centres. In each
shard every vector is joined to some near ones and a few far ones, robustly pruned: a
neighbour that lies closer to another neighbour is left out. A vector's lists from all
its shards are united. A search walks greedily from a shard's medoid to the vector and
then widens over all neighbours within range. Each link is confirmed in double precision.
The share of links found is audited on a sample, and the overlap grows until it is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.components import connected_groups
from casecurve.llm.storage import stored
from casecurve.llm.vectors import usable_rows

NEAR, FAR, DEGREE, PRUNING = 48, 16, 24, 1.2
#: How many pairs of vectors a task compares at once, which bounds its memory in shards of any size.
AT_ONCE = 2_000_000


def _unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 (by their largest component first, so that none overflows)."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _units(batches):
    import pyarrow as pa

    for batch in batches:
        rows, matrix = usable_rows(batch.column(1))
        some = np.abs(matrix).max(axis=1, initial=0) > 0
        rows, matrix = rows[some], matrix[some]
        matrix = _unit(matrix) if len(matrix) else matrix
        # Zeros at the end mean nothing: equal directions have equal bytes.
        vectors = [np.trim_zeros(v, "b").tobytes() for v in matrix]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(vectors, pa.binary())], ["id", "vector"])


def _stack(column) -> np.ndarray:
    vectors = [np.frombuffer(v) for v in column.to_pylist()]
    out = np.zeros((len(vectors), max(map(len, vectors))))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def cluster_centres(sample: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``number`` clusters by cosine (k-means from a random start)."""
    random = np.random.default_rng(1)
    centres = sample[random.choice(len(sample), min(number, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = _products(sample, centres).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        full = np.linalg.norm(sums, axis=1) > 0
        centres[full] = _unit(sums[full])
    return centres


def _assigned(batches, centres: np.ndarray, overlap: int):
    import pyarrow as pa

    for whole in batches:
        step = AT_ONCE // len(centres) + 1
        for batch in (whole.slice(start, step) for start in range(0, whole.num_rows, step)):
            nearest = np.argsort(-_products(_stack(batch.column(1)), centres), axis=1)[:, :overlap]
            which = pa.array(np.repeat(np.arange(batch.num_rows), nearest.shape[1]))
            columns = [pa.array(nearest.ravel().astype(np.int64)), batch.column(0).take(which), batch.column(1).take(which)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "node", "vector"])


def pruned_neighbours(vectors: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
    """Each vector's neighbours after robust pruning, as places in ``vectors``."""
    n, out = len(vectors), []
    step = min(512, AT_ONCE // n + 1)
    for start in range(0, n, step):
        part = vectors[start : start + step]
        products = part @ vectors.T
        products[np.arange(len(part)), np.arange(start, start + len(part))] = -2
        near = np.argpartition(-products, min(NEAR, n - 1), axis=1)[:, :NEAR]
        found = np.concatenate((near, random.integers(0, n, (len(part), FAR))), axis=1)
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(products, found, 1), axis=1), 1)
        distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(products, found, 1), 0))
        alive = found != np.arange(start, start + len(part))[:, None]
        chosen = np.full((len(part), DEGREE), -1)
        for k in range(DEGREE):
            pick, some = alive.argmax(axis=1), alive.any(axis=1)
            place = found[np.arange(len(part)), pick]
            chosen[some, k] = place[some]
            between = np.sqrt(np.maximum(2 - 2 * np.einsum("ijk,ik->ij", vectors[found], vectors[place]), 0))
            alive &= PRUNING * between > distance
            alive &= found != place[:, None]
        out += [c[c >= 0] for c in chosen]
    return out


def _neighbours(table):
    import pyarrow as pa

    nodes = table.column("node").to_numpy()
    lists = pruned_neighbours(_stack(table.column("vector")), np.random.default_rng(len(nodes))) if len(nodes) > 1 else [[]]
    return pa.table({"node": nodes, "neighbours": pa.array([nodes[x] if len(x) else [] for x in lists], pa.list_(pa.int64()))})


def within_range(vectors: np.ndarray, lists: list[np.ndarray], least: float) -> Iterator[np.ndarray]:
    """Pairs of places whose product may be ``least`` or more, as found by searches for some vectors at a time."""
    n = len(vectors)
    sizes = np.array([len(x) for x in lists])
    flat, first = np.concatenate([*lists, [0]]).astype(np.int64), np.cumsum(sizes) - sizes

    def around(query: np.ndarray, place: np.ndarray):
        count = sizes[place]
        at = np.repeat(first[place] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(query, count), flat[at]

    product = lambda q, p: np.einsum("ij,ij->i", vectors[q], vectors[p])
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    step = AT_ONCE // n + 1
    for start in range(0, n, step):
        yield _searched(np.arange(start, min(start + step, n)), medoid, n, around, product, least)


def _searched(queries: np.ndarray, medoid: int, n: int, around, product, least: float) -> np.ndarray:
    # Greedy walks from the medoid, all at once.
    at, score = np.full(n, medoid), np.zeros(n)
    score[queries], walking = product(queries, at[queries]), queries
    while len(walking):
        q, p = around(walking, at[walking])
        s = product(q, p)
        order = np.lexsort((-s, q))
        q, p, s = q[order], p[order], s[order]
        top = np.flatnonzero(np.diff(q, prepend=-1))
        better = s[top] > score[q[top]]
        walking = q[top][better]
        at[walking], score[walking] = p[top][better], s[top][better]
    # From where the walk ends, and from the vector itself, widen while in range.
    seen = np.unique(np.concatenate((queries * n + at[queries], queries * n + queries)))
    edge, found = seen, []
    while len(edge):
        inside = np.concatenate([part[product(part // n, part % n) >= least - 0.05] for part in np.array_split(edge, len(edge) // 200_000 + 1)])
        found.append(inside)
        fresh = [np.unique(q * n + p) for part in np.array_split(inside, len(inside) // 50_000 + 1) for q, p in [around(part // n, part % n)]]
        edge = np.setdiff1d(np.concatenate(fresh), seen)
        seen = np.union1d(seen, edge)
    pairs = np.concatenate(found)
    return np.stack((pairs // n, pairs % n))


def _links(batches, least: float):
    import pyarrow as pa

    table = pa.Table.from_batches(batches)
    nodes, vectors = table.column("node").to_numpy(), _stack(table.column("vector"))
    order = np.argsort(nodes)
    lists = []
    for x in table.column("neighbours").to_pylist():
        x = np.array(x, dtype=np.int64)
        place = order[np.minimum(np.searchsorted(nodes, x, sorter=order), len(nodes) - 1)]
        lists.append(place[nodes[place] == x])
    for a, b in within_range(vectors, lists, least):
        for start in range(0, len(a), 200_000):
            i, j = a[start : start + 200_000], b[start : start + 200_000]
            sure = (nodes[i] != nodes[j]) & (np.einsum("ij,ij->i", vectors[i], vectors[j]) >= least)
            i, j = nodes[i[sure]], nodes[j[sure]]
            yield pa.RecordBatch.from_pydict({"a": np.minimum(i, j), "b": np.maximum(i, j)})


def _true_links(batches, nodes: np.ndarray, vectors: np.ndarray, least: float, most: int = 5):
    """Links of the given vectors, at most ``most`` of each in a batch: large groups need no more."""
    import pyarrow as pa

    for batch in batches:
        if batch.num_rows:
            own, matrix = batch.column(0).to_numpy(zero_copy_only=False), _stack(batch.column(1))
            for start in range(0, len(nodes), 500):
                some = nodes[start : start + 500]
                j, i = np.nonzero((_products(vectors[start : start + 500], matrix) >= least) & (some[:, None] != own))
                few = np.arange(len(j)) - np.searchsorted(j, j) < most
                of, other = some[j[few]], own[i[few]]
                columns = [pa.array(x) for x in (of, np.minimum(of, other), np.maximum(of, other))]
                yield pa.RecordBatch.from_arrays(columns, ["of", "a", "b"])


def _share_found(true: DataFrame, groups: DataFrame, links: DataFrame) -> float:
    """The share of true links that were found; each group counts the same, and in it each vector."""
    found = true.join(links.withColumn("found", F.lit(1)), ["a", "b"], "left").join(groups.withColumnRenamed("node", "of"), "of")
    vectors = found.groupBy("component", "of").agg(F.avg(F.coalesce("found", F.lit(0))).alias("share"))
    return vectors.groupBy("component").agg(F.avg("share").alias("share")).agg(F.avg("share")).first()[0] or 0.0


def linked_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    least: float = 0.9,
    shard_size: int = 1500,
    sample: int = 20_000,
    audited: int = 500,
    recall: float = 0.98,
    evidence: int = 100,
) -> DataFrame:
    """Link the vectors whose cosine is ``least`` or more.

    Returns a row per vector: ``id``, ``n_links`` (others linked directly), ``component_id``
    (the smallest id reachable by links, itself included) and ``kept`` (whether it is that one).

    The cluster centres are fitted to at most ``sample`` vectors, and all vectors are
    indexed and searched. ``audited`` vectors are compared with all others, and more of the
    sample until their links belong to ``evidence`` groups. Below a share of ``recall`` of
    these links, every vector goes into twice as many shards; if the whole sample has too
    few groups to judge by, it goes into eight at least. Vectors that
    point the same way are searched once. Vectors that are null, zero or hold null or
    non-finite components, and rows without an id, link with nothing; shorter vectors count
    as filled up with zeros. Rows that share an id count as separate vectors of one node.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    units = rows.where("id IS NOT NULL").mapInArrow(_units, "id long, vector binary")
    units = stored(units.withColumn("print", F.sha2("vector", 256)), "unit-vectors")
    classes = units.groupBy("print").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    classes = stored(classes, "vector-classes")
    nodes = units.join(classes, "print").where("id = node").select("node", "vector").distinct()
    nodes = stored(nodes, "distinct-vectors")
    number, overlap = max(nodes.count() // shard_size, 1), 2
    picked = nodes.orderBy(F.xxhash64("node"), "node").limit(sample).collect()
    links = nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)

    def linked(batches: Iterator[pyarrow.RecordBatch]) -> Iterator[pyarrow.RecordBatch]:
        return _links(batches, least)

    if picked:
        import pyarrow as pa

        picked_nodes = np.array([r.node for r in picked], dtype=np.int64)
        matrix = _stack(pa.array([bytes(r.vector) for r in picked], pa.binary()))
        centres = cluster_centres(matrix, number)
        true, start, size, known = None, 0, audited, 0
        while start < len(picked) and known < evidence:
            some = picked_nodes[start : start + size], matrix[start : start + size]
            part = stored(nodes.mapInArrow(lambda b, s=some: _true_links(b, *s, least), "of long, a long, b long"), "true-links")
            true = part if true is None else true.union(part)
            groups = connected_groups(true.select("a", "b"))
            known = groups.select("component").distinct().count()
            start, size = start + size, 3 * size
        if known < evidence and len(picked) == sample:
            overlap = 8
        while True:
            width = min(overlap, len(centres))
            members = stored(nodes.mapInArrow(lambda b, w=width: _assigned(b, centres, w), "shard long, node long, vector binary"), "members")
            lists = members.groupBy("shard").applyInArrow(_neighbours, "node long, neighbours array<long>")
            graph = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
            found = members.join(graph, "node").groupBy("shard").applyInArrow(linked, "a long, b long")
            links = stored(found.distinct(), "vector-links")
            if width == len(centres) or (known == 0 or _share_found(true, groups, links) >= recall):
                break
            overlap *= 2
    copies = classes.groupBy("node").agg(F.sum("copies").alias("copies"))
    both = links.union(links.select("b", "a")).join(copies.withColumnRenamed("node", "b"), "b")
    linked = both.groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("linked"))
    classes = classes.join(linked, "node", "left").join(connected_groups(links), "node", "left")
    counts = (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    classes = classes.select("print", counts, F.coalesce("component", "node").alias("component_id"))
    found = units.select("id", "print").join(classes, "print").select("id", "n_links", "component_id")
    alone = rows.select("id").join(found.select("id"), "id", "left_anti").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.expr("id <=> component_id"))
