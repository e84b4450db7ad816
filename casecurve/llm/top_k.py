"""Exact search for the highest inner products between integer vectors (MaxScore).

Each dimension is a term whose posting list holds all vectors' weights. The vectors lie in
shards. For a query, the terms that together can't reach the lowest score that still
counts are non-essential: only the other lists are traversed in full. The non-essential
ones are probed for the vectors that can still compete, the strongest first. The best of
all shards are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.storage import stored
from casecurve.llm.vectors import usable_rows

BLOCK = "block long, ids binary, weights binary, width int"
FOUND = "query_id long, vec_id long, score long"


def _blocks(batches, scale: float, size: int):
    import pyarrow as pa
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            rows, matrix = usable_rows(part.column(1))
            if len(rows):
                ids = part.column(0).to_numpy(zero_copy_only=False)[rows].astype(np.int64)
                weights = np.floor(scale * matrix)
                number += 1
                columns = [[number], [ids.tobytes()], [weights.tobytes()], [weights.shape[1]]]
                kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [c.split()[0] for c in BLOCK.split(", ")])


def _matrix(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    weights = np.frombuffer(row[f"weights_{side}"]).reshape(-1, row[f"width_{side}"])
    return np.frombuffer(row[f"ids_{side}"], dtype=np.int64), weights


def best_in_shard(query: np.ndarray, query_id: int, ids: np.ndarray, lists: np.ndarray, low, high, k: int):
    """The ``k`` best vectors of a shard for one query; ``lists`` has a row for each term."""
    bounds = np.maximum(np.maximum(query * low, query * high), 0)
    order = np.argsort(bounds, kind="stable")
    below = np.cumsum(bounds[order])
    # The first vectors set the score to beat.
    own = ids != query_id
    first = (query @ lists[:, : 16 * k])[own[: 16 * k]]
    beat = np.partition(first, -k)[-k] if len(first) >= k else -np.inf
    split = int(np.searchsorted(below, beat, side="left"))
    essential, rest = order[split:], order[:split][::-1]
    scores = query[essential] @ lists[essential]
    left = np.flatnonzero(own & (scores + (below[split - 1] if split else 0) >= beat))
    scores = scores[left]
    for start in range(0, len(rest), 8):
        terms = rest[start : start + 8]
        scores = scores + query[terms] @ lists[np.ix_(terms, left)]
        remaining = bounds[rest[start + 8 :]].sum()
        if len(scores) > k:
            beat = max(beat, np.partition(scores, -k)[-k] - np.abs(query[rest[start + 8 :]] * np.maximum(-low, high)[rest[start + 8 :]]).sum())
        able = scores + remaining >= beat
        left, scores = left[able], scores[able]
    best = np.lexsort((ids[left], -scores))[:k]
    return ids[left[best]], scores[best]


def _search(batches, k: int):
    import pyarrow as pa

    for rows in batches:
        for row in rows.to_pylist():
            query_ids, queries = _matrix(row, "q")
            ids, weights = _matrix(row, "v")
            width = min(queries.shape[1], weights.shape[1])
            queries, lists = queries[:, :width], np.ascontiguousarray(weights[:, :width].T)
            if np.abs(queries).max() * np.abs(lists).max() * width >= 2**53:
                queries, lists = (np.vectorize(int, otypes=[object])(x) for x in (queries, lists))
            low, high = lists.min(axis=1), lists.max(axis=1)
            out = [(q, *best_in_shard(x, q, ids, lists, low, high, k)) for q, x in zip(query_ids.tolist(), queries)]
            columns = [np.repeat([q for q, _, _ in out], [len(i) for _, i, _ in out]), np.concatenate([i for _, i, _ in out])]
            columns.append(np.concatenate([s for _, _, s in out]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in FOUND.split(", ")])


def highest_products(
    vectors: DataFrame, queries: str, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 5, scale: int = 256
) -> DataFrame:
    """For each vector that meets the SQL condition ``queries``, the ``k`` others with the highest inner products.

    Components are scaled and rounded down to integers. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller id, and where there are fewer than
    ``k`` others all are returned. The condition may use the column ``id``.

    Vectors that are null or hold null or non-finite components take no part, nor do rows
    without an id. Shorter vectors count as filled up with zeros. Candidates that share
    an id and a score count once, and none answers a query with its own id. Scores must fit a long.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where("id IS NOT NULL")
    shards = stored(rows.mapInArrow(lambda b: _blocks(b, scale, 8192), BLOCK), "vector-shards")
    asked = stored(rows.where(queries).mapInArrow(lambda b: _blocks(b, scale, 1024), BLOCK), "query-blocks")
    # Every block of queries meets every shard. Tasks read both from storage, so no copies pass
    # through the driver or a shuffle, however many shards there are.
    side = lambda table, s: table.select(*(F.col(c).alias(f"{c}_{s}") for c in ("ids", "weights", "width")))
    met = side(shards, "v").hint("shuffle_replicate_nl").crossJoin(side(asked, "q"))
    found = met.mapInArrow(lambda b: _search(b, k), FOUND)
    ranked = found.distinct().groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("best"))
    ranked = ranked.select("query_id", F.posexplode("best").alias("rank", "b"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))
