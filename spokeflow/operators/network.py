"""Graph algorithms on the station network, with edges weighted by trip count.

Trips are first aggregated to one row per route, so the cost of an iteration is independent of trip volume.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.numbers import total
from spokeflow.operators.ranking import top_n_per_group
from spokeflow.operators.routes import one_way_trips
from spokeflow.sources.scratch import checkpointed

STEPS_PER_CHECKPOINT = 7
# Each pointer jump doubles the distance covered, so this limit is enough for any acyclic path.
MAX_JUMPS = 64


def _build_edges(fact: DataFrame) -> DataFrame:
    return (
        one_way_trips(fact)
        .groupBy(
            F.col("start_station_id").alias("source"),
            F.col("end_station_id").alias("target"),
        )
        .agg(F.count("*").alias("trips"))
    )


def _propagate_scores(edges: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    """Run `STEPS_PER_CHECKPOINT` power iteration steps, keeping each step's scores as a column."""
    is_self_loop = F.col("source") == F.col("target")
    step_cols = ["step_0"]
    history = scores.toDF("source", *step_cols)
    for step in range(1, STEPS_PER_CHECKPOINT + 1):
        previous_scores = [
            F.max(F.when(is_self_loop, F.col(step_col))) for step_col in step_cols
        ]
        inflow = F.sum(F.col("share") * F.col(step_cols[-1]))
        step_cols.append(f"step_{step}")
        history = (
            edges.join(history, "source")
            .groupBy("target")
            .agg(*previous_scores, 1 - damping + damping * inflow)
        )
        history = history.toDF("source", *step_cols)
    return history


def _extrapolate(step_cols: list[str], gram_matrix: np.ndarray) -> Column:
    """Combine the steps to minimise the residual (reduced rank extrapolation), given their deltas' Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(step_cols))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return sum(
        F.col(step_col) * float(weight)
        for step_col, weight in zip(step_cols, weights / weights.sum())
    )


def _page_rank(
    edges: DataFrame, stations: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate PageRank until the L1 change in one step, relative to the total score, is within `tolerance`.

    Redistributing the scores of dangling nodes (stations without departures) only scales all scores uniformly,
    so it is skipped and accounted for by the final normalisation.
    """
    scores = stations.select("station_id", F.lit(1.0))
    residual_bound, extrapolating = np.inf, True
    while True:
        history = checkpointed(_propagate_scores(edges, scores, damping))
        step_cols = history.columns[1:]
        deltas = [
            f"({current} - {previous})"
            for previous, current in zip(step_cols, step_cols[1:])
        ]
        inner_products_sql = ", ".join(
            f"sum({left} * {right})" for left in deltas for right in deltas
        )
        total_score, residual, gram = history.agg(
            total(step_cols[-1]),
            total(F.abs(F.expr(deltas[-1]))),
            F.expr(f"array({inner_products_sql})"),
        ).first()
        if residual <= tolerance * total_score:
            return history.select(
                F.col("source").alias("station_id"),
                (F.col(step_cols[-1]) / total_score).alias("score"),
            )
        # Extrapolation saves most steps, but is disabled if it ever misses the bound that power iteration guarantees.
        extrapolating = extrapolating and residual <= residual_bound
        residual_bound = residual * damping**STEPS_PER_CHECKPOINT
        next_score = (
            _extrapolate(step_cols[1:], np.reshape(gram, (len(deltas), -1)))
            if extrapolating
            else step_cols[-1]
        )
        scores = history.select("source", next_score)


def station_flow_rank(
    fact: DataFrame,
    stations: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return each station's weighted PageRank and its outbound and inbound one-way trip counts.

    High scores indicate where bikes tend to accumulate.
    """
    if not (0 <= damping < 1 and tolerance >= 1e-14):
        raise ValueError(
            "The scores converge only for damping in [0, 1) and a tolerance of at least 1e-14"
        )
    # Zero-weight self-loops keep idle stations in the result of each step.
    self_loops = stations.select("station_id", "station_id", F.lit(0))
    edges = checkpointed(
        _build_edges(fact)
        .union(self_loops)
        .withColumn("out_trips", F.sum("trips").over(Window.partitionBy("source")))
        .withColumn("share", F.col("trips") / F.greatest("out_trips", F.lit(1)))
    )
    transitions = edges.select("source", "target", "share").persist()
    try:
        scores = _page_rank(transitions, stations, damping, tolerance)
    finally:
        transitions.unpersist()
    traffic = edges.groupBy(F.col("target").alias("station_id")).agg(
        F.max(F.when(F.col("source") == F.col("target"), F.col("out_trips"))).alias(
            "out_trips"
        ),
        F.sum("trips").alias("in_trips"),
    )
    return traffic.join(scores, "station_id")


def find_strongest_partners(fact: DataFrame) -> DataFrame:
    """Return each station's `partner`: the neighbour with the largest share of its own trips to or from that station."""
    both_directions = F.array(
        F.struct(F.col("source").alias("station_id"), F.col("target").alias("partner")),
        F.struct(F.col("target").alias("station_id"), F.col("source").alias("partner")),
    )
    # Unlike a double, 24 decimal places can distinguish any two shares of up to a trillion trips.
    share = F.col("trips").cast("decimal(38,24)") / F.sum("trips").over(
        Window.partitionBy("partner")
    )
    candidates = (
        _build_edges(fact)
        .select(F.inline(both_directions), "trips")
        .groupBy("station_id", "partner")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("share", share)
    )
    return top_n_per_group(
        candidates, ["station_id"], 1, F.desc("share"), "partner"
    ).select("station_id", "partner")


def _with_two_hop_partner(links: DataFrame) -> DataFrame:
    next_hops = links.select(
        F.col("station_id").alias("partner"), F.col("partner").alias("onward")
    )
    return links.join(next_hops, "partner")


def station_zones(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Assign service zones: the connected components of `find_strongest_partners`, labelled by smallest station id.

    A station's partner also maximises trips / (own total x partner's total), which is symmetric. Edge weights
    therefore never decrease along a path, and every path ends in one mutual pair. Pointer jumping (moving to
    the partner's partner) halves the distance to that pair in each iteration.
    """
    station = F.col("station_id")
    partner = F.col("partner")
    next_hop = F.col("onward")
    parent = F.when(next_hop == station, F.least(station, partner)).otherwise(partner)
    links = _with_two_hop_partner(checkpointed(find_strongest_partners(fact))).select(
        station, parent.alias("partner")
    )
    for _ in range(MAX_JUMPS):
        two_hops = _with_two_hop_partner(links)
        links = checkpointed(
            two_hops.select(
                station, next_hop.alias("partner"), (next_hop != partner).alias("moved")
            )
        )
        if links.filter("moved").isEmpty():
            break
    else:
        raise RuntimeError("The ties between stations form a circle")
    roots = stations.join(links, "station_id", "left").select(
        station, F.coalesce(partner, station).alias("root")
    )
    window = Window.partitionBy("root")
    return roots.select(
        station,
        F.min(station).over(window).alias("zone_id"),
        F.count("*").over(window).alias("zone_size"),
    )
