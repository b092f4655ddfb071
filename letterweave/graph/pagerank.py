"""PageRank of actors, weighted by the letters they send.

The ranks solve ``rank = 1 + damping * inflow(rank)``. Normalizing the solution to sum to 1 accounts
for teleportation from dangling nodes (actors who send nothing), so no step needs a global sum.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import zero_if_null
from letterweave.graph.adjacency import Adjacency, adjacency_of
from letterweave.graph.links import Network, build_network, join_endpoint_values

DAMPING = 0.85
TOLERANCE = 1e-3
# A cycle runs the fewest steps that reduce any error to this fraction (eight at default damping).
CYCLE_CONTRACTION = 0.3


def _build_transitions(network: Network, damping: float) -> DataFrame:
    """Return arcs with their damped ``share`` of rank; ``onward`` flags a non-dangling ``dst``."""
    totals = network.links.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("sent")
    )
    out_weights = network.scratch.save(totals)
    return join_endpoint_values(network.links, out_weights, "src", "dst").select(
        "src",
        "dst",
        (damping * F.col("weight") / F.col("src_sent")).alias("share"),
        F.col("dst_sent").isNotNull().alias("onward"),
    )


def _propagate_ranks(
    adjacency: Adjacency,
    ranks: DataFrame,
    steps: int,
    teleport: DataFrame | None = None,
) -> DataFrame:
    """Propagate ``(id, rank)`` for several steps in one query plan, adding ``teleport`` each step.

    Arcs into dangling nodes only affect the result in the last step, so earlier steps skip them.
    """
    message = F.col("dst").alias("id"), (F.col("share") * F.col("rank")).alias("rank")
    rank_sum = F.sum("rank").alias("rank")
    for steps_left in reversed(range(steps)):
        arcs = adjacency.send(ranks, dense=True)
        inflow = (arcs.filter("onward") if steps_left else arcs).select(*message)
        ranks = (
            (inflow if teleport is None else inflow.union(teleport))
            .groupBy("id")
            .agg(rank_sum)
        )
    return ranks


def _run_iteration_cycle(
    adjacency: Adjacency, state: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Update each vertex's ``rank`` from its current ``guess`` and extrapolate the next guess.

    The teleport contribution is constant across cycles and is stored in ``base``. Slowly decaying
    errors occur in small groups with no outgoing links and keep their direction between cycles, so
    the guess is extrapolated with heavy-ball momentum (Polyak, 1964). Each cycle has enough steps
    for this to converge on any graph.
    """
    propagated = _propagate_ranks(
        adjacency, state.select("id", F.col("guess").alias("rank")), steps
    )
    sqrt_gap = math.sqrt(1 - damping**steps)
    step_size = (2 / (1 + sqrt_gap)) ** 2
    momentum = ((1 - sqrt_gap) / (1 + sqrt_gap)) ** 2
    rank = F.col("base") + zero_if_null("rank")
    guess = F.col("guess")
    next_guess = (
        guess + step_size * (rank - guess) + momentum * (guess - F.col("last_guess"))
    )
    return (
        state.drop("rank")
        .join(propagated, "id", "left")
        .withColumns({"rank": rank, "guess": next_guess, "last_guess": guess})
    )


def actor_pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each node's ``score``. Scores sum to 1, with relative errors below ``tolerance``."""
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    network = build_network(edges, directed=True)
    if not network.n_vertices:
        return network.vertices.select("node", F.lit(0.0).alias("score"))

    steps = math.ceil(math.log(CYCLE_CONTRACTION, damping))
    # Each cycle scales a relative change by at most 1 - base / rank, so the sum of all remaining
    # changes is bounded by max(rank / base) times the latest one.
    max_change = F.max(
        F.abs(F.col("rank") - F.col("last_guess")) / F.greatest("rank", "base")
    )
    error_bound = max_change * F.max(F.col("rank") / F.col("base"))

    scratch = network.scratch
    teleport = network.vertices.select("id", F.lit(1.0).alias("rank"))
    with adjacency_of(
        _build_transitions(network, damping), network.n_links
    ) as adjacency:
        initial_ranks = _propagate_ranks(adjacency, teleport, steps - 1, teleport)
        initial_cols = {
            "base": F.col("rank"),
            "guess": F.col("rank"),
            "last_guess": F.lit(0.0),
        }
        state, error = scratch.save(initial_ranks.withColumns(initial_cols)), math.inf
        while error > tolerance:
            next_state = _run_iteration_cycle(adjacency, state.rows, steps, damping)
            previous, state = state, scratch.save(
                next_state, error=error_bound, mass=F.sum("rank")
            )
            scratch.discard(previous)
            error = state.metrics["error"]
    score = (F.col("rank") / state.metrics["mass"]).alias("score")
    return scratch.finish(network.vertices.join(state.rows, "id").select("node", score))
