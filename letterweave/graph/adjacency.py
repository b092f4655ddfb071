"""Pre-partitioned, cached arcs for iterative message-passing algorithms."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.sources.scratch import ScratchDir, cached

SHARD_ARCS = 500_000
MAX_HUBS = 100_000
MIN_PARTITION_ARCS = 30_000
# Below this arc count, broadcasting the vertex state is faster than a partitioned join.
SMALL_GRAPH_ARCS = 250_000


def _with_shard_counts(rows: DataFrame, hubs: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(hubs), "id", "left").fillna(1, ["shards"])


@dataclass(frozen=True)
class Adjacency:
    """Cached ``arcs``, partitioned by source vertex ``id`` and, if there are ``hubs``, by shard."""

    arcs: DataFrame
    hubs: DataFrame | None
    n_arcs: int

    def send(self, state: DataFrame, dense: bool = False) -> DataFrame:
        """Join vertex state to its outgoing arcs on ``id``. Only ``state`` is shuffled.

        Set ``dense`` when the state may cover most vertices and is not worth broadcasting.
        """
        join_keys = ["id"]
        if self.hubs is not None:
            join_keys.append("shard")
            shard_ids = F.explode(
                F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1)
            )
            state = _with_shard_counts(state, self.hubs).withColumn("shard", shard_ids)
        if dense and self.n_arcs > SMALL_GRAPH_ARCS:
            state = state.hint("merge")
        return self.arcs.join(state, join_keys)


@contextmanager
def adjacency_of(arcs: DataFrame, n_arcs: int) -> Iterator[Adjacency]:
    """Partition and cache ``n_arcs`` arcs (src, dst, ...) for the duration of the context.

    To limit skew, each hub's arcs are salted into shards of bounded size. A hub has more than
    ``1 / MAX_HUBS`` of all arcs, which bounds the size of the broadcast hub table.
    """
    spark = arcs.sparkSession
    arcs = arcs.withColumnRenamed("src", "id")
    shard_size = max(SHARD_ARCS, math.ceil(n_arcs / MAX_HUBS))
    keys = ["id"]
    hubs = None
    scratch = ScratchDir(spark, "hubs")
    if n_arcs > shard_size:
        shard_counts = arcs.groupBy("id").agg(
            F.ceil(F.count("*") / shard_size).alias("shards")
        )
        saved_hubs = scratch.save(shard_counts.filter(F.col("shards") > 1))
        hubs = saved_hubs.rows if saved_hubs.count else None
    if hubs is not None:
        keys.append("shard")
        salt = F.pmod("dst", "shards")
        arcs = _with_shard_counts(arcs, hubs).withColumn("shard", salt).drop("shards")

    # Matching the session's shuffle partition count avoids reshuffling freshly aggregated state.
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(max_partitions, 1 + n_arcs // MIN_PARTITION_ARCS)
    with cached(
        arcs.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    ) as cached_arcs:
        # Materialise the cache first; the planner ignores its partitioning until then.
        cached_arcs.write.format("noop").mode("append").save()
        yield Adjacency(cached_arcs, hubs, n_arcs)
    scratch.keep_only()
