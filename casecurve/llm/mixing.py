"""Mix documents of several sources so that each source's words come to a target.

Targets follow the sources' weights, up to a number of repeats. The documents of a
source are dealt into blocks at random; a source's target fixes how many blocks the
mix draws from it, whole passes first. A splitting tree deals these quotas out to the
output shards: at each fork a multivariate hypergeometric draw says how many blocks of
each source go left, so every shard gets a random share and the quotas stay exact.
Each shard then takes the next blocks of a source's random order and is shuffled on
its own. Sources are collected to the driver, documents never.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.storage import stored

#: Before the places of all documents.
FIRST_PLACE = "(-9223372036854775807L - 1L)"
WORDS = r"[^\x20\x09-\x0D]++"


def source_targets(sizes: list[int], weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> list[float]:
    """Each source's target: its weight's share of all words, at most ``most`` times its size.

    Weights repeat along the sources. What a full source can't take is shared out
    again by weight until no target is above its limit.
    """
    share = [float(weights[i % len(weights)]) for i in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_:
        unit = left / sum(share[i] for i in open_)
        full = [i for i in open_ if share[i] * unit >= most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else share[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deal blocks of several sources out to shards of equal size: a row for each shard."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    total = int(quotas.sum())
    drawn = random.multivariate_hypergeometric(quotas, total * left // shards, method="marginals") if total else quotas
    return np.vstack((split_quotas(drawn, left, random), split_quotas(quotas - drawn, shards - left, random)))


class Mix:
    """The plan of a mix: which shards take each block of documents."""

    def __init__(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
        weights: tuple[int, ...] = (5, 2, 1),
        most: int = 3,
        shards: int = 64,
        blocks: int = 4096,
        seed: int = 1,
    ):
        self.documents, self.shards, self.seed = documents, shards, seed
        self.columns = {
            "id": F.col(id_column).cast("long"),
            "source": F.col(source_column).cast("string"),
            "place": F.xxhash64(F.col(id_column).cast("long"), F.lit(seed)),
            "size": F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORDS)), F.lit(0)).cast("long"),
        }
        self.sized = stored(documents.select(*(c.alias(n) for n, c in self.columns.items())), "sizes")
        found = self.sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        names = sorted(found, key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
        sizes = [r["size"] for r in names]
        targets, total = source_targets(sizes, weights, most), max(sum(sizes), 1)
        # A source's number of blocks is a power of two: its part of ``blocks``, or 32 documents a block.
        counts = [1 << max(min(blocks * r["size"] // total, r["rows"] // 32), 1).bit_length() - 1 for r in names]
        spark = documents.sparkSession
        self.sources = spark.createDataFrame(
            [(i, r.source, s, t, n) for i, (r, s, t, n) in enumerate(zip(names, sizes, targets, counts))],
            "number int, source string, source_size long, target double, blocks long",
        )
        self.plan = spark.createDataFrame(self._plan(sizes, targets), "number int, block long, shards array<int>, last_place long, more_place long")

    def _placed(self, table: DataFrame) -> DataFrame:
        """``table`` (with source and place) beside its source's figures and its block."""
        sources = F.broadcast(self.sources.withColumnRenamed("source", "name"))
        block = F.expr("shiftrightunsigned(place, 40) & (blocks - 1)")
        return table.join(sources, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").withColumn("block", block)

    def _plan(self, sizes, targets) -> list[tuple]:
        """For each block the shards that take it, and which documents of it the last one takes (null: all)."""
        words = [dict() for _ in sizes]
        for r in self._placed(self.sized).groupBy("number", "block").agg(F.sum("size").alias("size")).collect():
            words[r.number][r.block] = r["size"]
        random = np.random.default_rng(self.seed)
        draws, open_ = [], []
        for i, (size, target) in enumerate(zip(sizes, targets)):
            passes = int(target // size) if size else 0
            need, order = target - passes * size, random.permutation(sorted(words[i])).tolist()
            drawn = order * passes
            for block in order if need >= 0.5 else []:
                drawn.append(block)
                if words[i][block] >= need:
                    open_.append((i, block, float(need)))
                    break
                need -= words[i][block]
            draws.append(drawn)
        quotas = split_quotas(np.array([len(d) for d in draws], dtype=np.int64), self.shards, random) if draws else []
        taken: dict[tuple[int, int], list[int]] = {}
        used = [0] * len(draws)
        for shard, quota in enumerate(quotas):
            for i, n in enumerate(quota.tolist()):
                for block in draws[i][used[i] : used[i] + n]:
                    taken.setdefault((i, block), []).append(shard)
                used[i] += n
        last = self._last_places(open_)
        partly = {(i, block): last[i] for i, block, _ in open_}
        return [(i, block, s, *partly.get((i, block), (None, None))) for (i, block), s in taken.items()]

    def _last_places(self, open_: list[tuple]) -> dict[int, tuple[int, int | None]]:
        """Which documents of each source's last block come nearest to what is needed.

        These are all up to a place, and one more that fills the gap best.
        """
        if not open_:
            return {}
        needs = self.documents.sparkSession.createDataFrame(open_, "number int, block long, need double")
        rows = self._placed(self.sized).join(F.broadcast(needs), ["number", "block"])
        rows = rows.groupBy("number", "need", "place").agg(F.sum("size").alias("size"))
        rows = stored(rows.withColumn("total", F.expr("sum(size) OVER (PARTITION BY number ORDER BY place)")), "last-blocks")
        gaps = rows.groupBy("number").agg(
            F.expr(f"coalesce(max(CASE WHEN total <= need THEN place END), {FIRST_PLACE})").alias("last"),
            F.expr("first(need) - coalesce(max(CASE WHEN total <= need THEN total END), 0)").alias("gap"),
        )
        more = rows.join(gaps, "number").where("place > last")
        more = more.groupBy("number").agg(F.expr("min_by(CASE WHEN abs(size - gap) < gap THEN place END, abs(size - gap))").alias("more"))
        return {r.number: (r.last, r.more) for r in gaps.join(more, "number", "left").collect()}

    def _with_shards(self, table: DataFrame) -> DataFrame:
        taken = self._placed(table).join(F.broadcast(self.plan), ["number", "block"], "left")
        beyond = "place > last_place AND NOT place <=> more_place"
        shards = F.expr(f"CASE WHEN {beyond} THEN slice(shards, 1, size(shards) - 1) ELSE shards END")
        return taken.withColumn("shards", F.coalesce(shards, F.array().cast("array<int>")))

    def taken(self) -> DataFrame:
        """Per document: ``id``, ``size`` in words, ``source_size``, its source's ``target``, the ``shards`` that hold it and words ``taken``."""
        words = (F.col("size") * F.size("shards")).alias("taken")
        return self._with_shards(self.sized).select("id", "size", "source_size", "target", "shards", words)

    def documents_in_order(self) -> DataFrame:
        """The mixed documents, repeats included: a partition for each shard, shuffled, with their own columns."""
        row = F.struct("*").alias("row")
        rows = self.documents.select(row, *(self.columns[c].alias(c) for c in ("source", "place")))
        rows = self._with_shards(rows).select("row", "place", F.posexplode("shards").alias("pass", "shard"))
        rows = rows.repartition(self.shards, "shard").sortWithinPartitions("shard", F.xxhash64("place", "pass"))
        return rows.select("row.*")
