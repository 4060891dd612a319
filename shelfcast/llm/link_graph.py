"""Host trust and distrust scores, propagated over the link graph by personalised PageRank.

Trust propagates forward from trusted seeds (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004). Distrust
propagates backward, from blocked seeds to the hosts that link to them (Krishnan and Raj, "Web Spam Detection with
Anti-Trust Rank", 2006), so a host is never penalised for its inbound links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfcast.llm.joins import lookup_join, materialize_by
from shelfcast.operators.reshape import union_by_name
from shelfcast.sources.workspace import materialize

TRUST, DISTRUST = "trust", "distrust"

DAMPING = 0.85
TOLERANCE = 1e-3
LINKS_PER_SLICE = 10_000

_MAX_STORED_STEPS = 6
_HOST_KEYS = ["kind", "host"]
_SLICE_KEYS = [*_HOST_KEYS, "slice"]


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    links_per_slice: int = LINKS_PER_SLICE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores for every ``host`` reachable from a seed.

    ``links`` has ``source`` and ``target`` hosts; duplicates, nulls and self-loops are ignored. ``seeds`` has
    ``host`` and its two weights. A host's score is its seed weight plus ``damping`` times the contributions from
    its neighbours, each of which splits its weight evenly. This is personalised PageRank in units of one seed, so
    thresholds are independent of graph size. Seeds with a distrust of 1 or more neither receive nor propagate trust.
    Iteration stops once the residual weight is at most ``tolerance`` times the total seed weight. Links are
    partitioned once, so each iteration shuffles only weights. Intermediate weights are aggregated every few
    iterations to keep storage from growing with the iteration count.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    degrees_df, adjacency_df = _build_adjacency_slices(links, links_per_slice)
    seeds = materialize(seeds)
    blocked_df = materialize(
        seeds.filter(col(DISTRUST) >= 1).select(lit(TRUST).alias("kind"), "host")
    )

    def build_frontier(weights_df: DataFrame) -> DataFrame:
        return materialize(
            weights_df.join(blocked_df, _HOST_KEYS, "left_anti").join(
                degrees_df, _HOST_KEYS, "left"
            )
        )

    frontier_df = build_frontier(
        seeds.unpivot("host", [TRUST, DISTRUST], "kind", "weight").filter(
            col("weight") > 0
        )
    )
    partial_scores = [frontier_df]
    residuals = seed_totals = _sum_weights_by_kind(frontier_df)
    while any(
        residual > tolerance * seed_totals[kind] for kind, residual in residuals.items()
    ):
        slice_id = explode(sequence(lit(0), col("slices") - 1)).alias("slice")
        frontier_df = build_frontier(
            frontier_df.select(
                *_HOST_KEYS,
                slice_id,
                (damping * col("weight") / col("degree")).alias("share"),
            )
            .join(adjacency_df.hint("merge"), _SLICE_KEYS)
            .select("kind", explode("neighbours").alias("host"), "share")
            .groupBy(*_HOST_KEYS)
            .agg(F.sum("share").alias("weight"))
        )
        if len(partial_scores) == _MAX_STORED_STEPS:
            partial_scores = [
                materialize(
                    union_by_name(partial_scores)
                    .groupBy(*_HOST_KEYS)
                    .agg(F.sum("weight").alias("weight"))
                )
            ]
        partial_scores.append(frontier_df)
        residuals = _sum_weights_by_kind(frontier_df)
    scores = (
        F.sum(when(col("kind") == kind, col("weight")).otherwise(0.0))
        for kind in (TRUST, DISTRUST)
    )
    return (
        union_by_name(partial_scores)
        .groupBy("host")
        .agg(*scores)
        .toDF("host", TRUST, DISTRUST)
    )


def _build_adjacency_slices(
    links: DataFrame, links_per_slice: int
) -> tuple[DataFrame, DataFrame]:
    """Return each host's ``degree`` and number of ``slices``, and each slice's ``neighbours``, per weight kind.

    A host's weight is replicated to each of its slices, so no single task processes all neighbours of a hub.
    """
    links = materialize(
        links.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    edges_df = union_by_name(
        links.select(
            lit(kind).alias("kind"),
            col(src_col).alias("host"),
            col(dst_col).alias("neighbour"),
        )
        for kind, src_col, dst_col in (
            (TRUST, "source", "target"),
            (DISTRUST, "target", "source"),
        )
    )
    degrees_df = edges_df.groupBy(*_HOST_KEYS).agg(count("*").alias("degree"))
    degrees_df = materialize_by(
        degrees_df.withColumn("slices", ceil(col("degree") / links_per_slice)),
        _HOST_KEYS,
    )
    hubs_df = degrees_df.filter(col("slices") > 1).drop("degree")
    slice_id = pmod(xxhash64("neighbour"), coalesce("slices", lit(1)))
    sliced_df = lookup_join(edges_df, hubs_df, _HOST_KEYS).withColumn("slice", slice_id)
    return degrees_df, materialize_by(
        sliced_df.groupBy(*_SLICE_KEYS).agg(
            collect_list("neighbour").alias("neighbours")
        ),
        _SLICE_KEYS,
    )


def _sum_weights_by_kind(weights_df: DataFrame) -> dict[str, float]:
    return dict(weights_df.groupBy("kind").agg(F.sum("weight")).collect())
