"""Byte-balanced sharding with a k-d tree over document metadata, using only DataFrame functions.

A node that must produce k shards is split on its highest-variance dimension at the byte-weighted median or, for odd
k, at the nearest quantile that gives equal-sized shards. All nodes of a level are split together by iteratively
refining histograms, so the split search never sorts the data and collects only aggregates to the driver. Documents
with similar metadata are co-located in the same shards.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, TimestampType

from spokeflow.llm.columns import digest
from spokeflow.sources.scratch import checkpointed, materialize_lookup

ROW_OVERHEAD_BYTES = 16
# Key layout per dimension, from high to low bits: coordinate, text digest bits, salt for splitting oversized groups.
COORDINATE_BITS, TEXT_BITS, PART_BITS = 22, 24, 16
TIE_BITS = TEXT_BITS + PART_BITS
WIDTH_BITS = 6
HISTOGRAM_ROWS = 16_384
MIN_BINS = 16
MAX_BINS = 2_048
CUT_TOLERANCE = 0.005
ROWS_PER_STRIPE = 250_000
RESULT_COLUMNS = ("doc_id", "size", "digest", "shard", "slot")


class _SplitSearch(NamedTuple):
    """Search state for a node's split point, which lies `wanted` bytes into keys `low` to `high` of `dimension`."""

    dimension: int
    low: int
    high: int
    wanted: int


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _coordinate(name: str, kind: DataType) -> Column:
    """Map a column to a coordinate: linear for times, log scale for numbers, else a hash to co-locate equal values."""
    if isinstance(kind, DateType):
        return F.unix_date(name).cast("double")
    if isinstance(kind, TimestampType):
        return F.col(name).cast("double")
    if isinstance(kind, NumericType):
        return F.when(F.abs(F.asinh(name)) < float("inf"), F.asinh(name))
    return F.when(F.col(name).isNotNull(), F.hash(name).cast("double"))


def _lookup_by_node(values: dict[int, int]) -> Column:
    """Look up the value for a row's node, or null if absent. A node's id is the index of its first shard."""
    values_csv = ",".join(str(values.get(node, "")) for node in range(max(values) + 1))
    return F.get(F.split(F.lit(values_csv), ",").try_cast("array<long>"), F.col("node"))


def _split_key(dimensions: dict[int, int]) -> Column:
    return F.get("keys", _lookup_by_node(dimensions).cast("int"))


def _select_split_dimensions(
    points_df: DataFrame, shard_counts: dict[int, int]
) -> dict[int, _SplitSearch]:
    """Start a search per non-empty node on the dimension with the highest byte-weighted variance (first on ties)."""
    bucket = F.shiftright("key", TIE_BITS + COORDINATE_BITS - WIDTH_BITS)
    size = F.col("size")
    moments_df = (
        points_df.filter(_lookup_by_node(shard_counts) > 1)
        .select("node", "size", F.posexplode("keys").alias("dimension", "key"))
        .groupBy("node", "dimension")
        .agg(
            F.sum(size),
            F.sum(size * bucket),
            F.sum(size * bucket * bucket),
            F.min("key"),
            F.max("key"),
        )
    )
    candidates = sorted(
        (
            total * sum_squares - weighted_sum**2,
            -dimension,
            node,
            low,
            high,
            total * (shard_counts[node] // 2) // shard_counts[node],
        )
        for node, dimension, total, weighted_sum, sum_squares, low, high in moments_df.collect()
    )
    return {
        node: _SplitSearch(-neg_dimension, low, high, left_bytes)
        for _, neg_dimension, node, low, high, left_bytes in candidates
    }


def _find_weighted_splits(
    points_df: DataFrame, searches: dict[int, _SplitSearch], tolerance: float
) -> dict[int, int]:
    """Return the last key of each node's left child, accurate to half of `tolerance` bytes or of one key's bytes."""
    split_keys = {}
    while searches:
        n_bins = min(MAX_BINS, max(MIN_BINS, HISTOGRAM_ROWS // len(searches)))
        dimensions, lows, highs, _ = (
            dict(zip(searches, field)) for field in zip(*searches.values())
        )
        bin_widths = {
            node: (highs[node] - lows[node]) // n_bins + 1 for node in searches
        }
        histogram_df = (
            points_df.select("node", "size", _split_key(dimensions).alias("key"))
            .filter(F.col("key").between(_lookup_by_node(lows), _lookup_by_node(highs)))
            .groupBy(
                "node",
                F.call_function(
                    "div",
                    F.col("key") - _lookup_by_node(lows),
                    _lookup_by_node(bin_widths),
                ).alias("bin"),
            )
            .agg(F.min("key"), F.max("key"), F.sum("size"))
        )
        refined_searches = {}
        for node, bins in groupby(sorted(histogram_df.collect()), lambda row: row.node):
            remaining_bytes = searches[node].wanted
            for _, _, low, high, bin_bytes in bins:
                if bin_bytes >= remaining_bytes:
                    break
                remaining_bytes -= bin_bytes
            if low < high and bin_bytes > tolerance:
                refined_searches[node] = _SplitSearch(
                    dimensions[node], low, high, remaining_bytes
                )
            else:
                split_keys[node] = high if 2 * remaining_bytes >= bin_bytes else low - 1
        searches = refined_searches
    return split_keys


def _descend(points_df: DataFrame, shards: int, tolerance: float) -> DataFrame:
    """Build the k-d tree level by level and store each point's shard in `node`."""
    shard_counts = {0: shards}
    while max(shard_counts.values()) > 1 and (
        searches := _select_split_dimensions(points_df, shard_counts)
    ):
        key = _split_key({node: search.dimension for node, search in searches.items()})
        right_children = {node: node + shard_counts[node] // 2 for node in searches}
        goes_right = key > _lookup_by_node(
            _find_weighted_splits(points_df, searches, tolerance)
        )
        child = F.when(
            goes_right, _lookup_by_node(right_children).cast("int")
        ).otherwise(F.col("node"))
        # The explode blocks predicate pushdown on `node`, which would make the filters grow severalfold per level.
        points_df = points_df.withColumn("node", F.explode(F.array(child)))
        for node, right in right_children.items():
            shard_counts[node], shard_counts[right] = (
                right - node,
                node + shard_counts[node] - right,
            )
    return points_df


def _with_copy_numbers(rows: DataFrame, max_bytes: float) -> DataFrame:
    """Add `copy`: unique per row where a duplicated id (including null) totals over `max_bytes`, otherwise null.

    `rows` must be materialized so that task retries generate the same numbers.
    """
    keyed_df = rows.withColumns(
        {"id_hash": F.xxhash64("doc_id"), "copy": F.monotonically_increasing_id()}
    )
    id_stats_df = keyed_df.groupBy("id_hash").agg(
        F.count("*").alias("id_rows"), F.sum("size").alias("id_bytes")
    )
    skewed_ids_df = materialize_lookup(
        id_stats_df.filter((F.col("id_rows") > 1) & (F.col("id_bytes") > max_bytes))
    )
    copy_number = F.when(F.col("id_rows").isNotNull(), F.col("copy")).alias("copy")
    return keyed_df.join(skewed_ids_df, "id_hash", "left").select(
        *rows.columns, copy_number
    )


def _with_slots(sharded_df: DataFrame, rows_per_shard: int) -> DataFrame:
    """Add `slot`, the row index within a shard, computed in hash stripes so that no task has to hold a whole shard."""
    n_stripes = rows_per_shard // ROWS_PER_STRIPE + 1
    striped_df = sharded_df.withColumn(
        "stripe", F.pmod(F.xxhash64("doc_id", "digest", "copy"), F.lit(n_stripes))
    )
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - F.col("count")
    offsets_df = (
        striped_df.groupBy("shard", "stripe")
        .count()
        .select("shard", "stripe", first_slot.alias("first_slot"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("doc_id", "digest")
    )
    return striped_df.join(
        materialize_lookup(offsets_df), ["shard", "stripe"]
    ).withColumn("slot", F.col("first_slot") + row_number - 1)


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
    carry: Sequence[str] = (),
    max_group_share: float = 0.05,
) -> DataFrame:
    """Return a manifest with one row per input row: `doc_id`, `size`, text `digest`, `shard`, `slot` and `carry` columns.

    Pass either the number of `shards` or the `target_bytes` per shard. `size` is the text's UTF-8 byte length (0 for
    null) plus 16. Slots are contiguous from 0. Identical texts use their minimum coordinate in each dimension and
    share a shard, unless their total size exceeds `max_group_share` of a shard; such a group may be split by id.
    Null metadata sorts first, and ties are broken by the text digest. Duplicate rows get distinct slots and share a
    shard unless they alone exceed that limit. Some shards are empty if there are too few rows. No other columns are
    read, and the text is never shuffled.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Name at least one dimension, and either a positive number of shards or their bytes"
        )
    axes = {
        f"x{index}": _coordinate(name, docs.schema[name].dataType)
        for index, name in enumerate(dimensions)
    }
    passthrough_cols = {
        f"carried{index}": name
        for index, name in enumerate(carry)
        if name not in RESULT_COLUMNS
    }
    projections = {
        "size": F.octet_length(_text()).cast("long") + ROW_OVERHEAD_BYTES,
        "digest": digest(_text()),
        **axes,
    }
    projections |= {alias: F.col(name) for alias, name in passthrough_cols.items()}
    rows = checkpointed(
        docs.select("doc_id", *(expr.alias(name) for name, expr in projections.items()))
    )

    extents = (
        F.struct(F.min(axis).alias("low"), (F.max(axis) - F.min(axis)).alias("length"))
        for axis in axes
    )
    n_rows, total_bytes, *extents = rows.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(1)), *extents
    ).first()
    shards = shards or -(-total_bytes // target_bytes)

    groups_df = rows.groupBy("digest").agg(
        F.sum("size").alias("weight"), *(F.min(axis).alias(axis) for axis in axes)
    )
    max_group_bytes = max_group_share * total_bytes / shards
    salt = F.xxhash64(
        "digest", F.when(F.col("weight") > max_group_bytes, F.struct("doc_id", "copy"))
    )
    tiebreaker = F.shiftleft(
        F.pmod("digest.high", F.lit(1 << TEXT_BITS)), PART_BITS
    ) + F.pmod(salt, F.lit(1 << PART_BITS))
    scaled_coords = (
        F.floor(
            (F.col(axis) - (low or 0)) / (length or 1) * ((1 << COORDINATE_BITS) - 2)
        )
        + 1
        for axis, (low, length) in zip(axes, extents)
    )
    keys = F.array(
        [
            F.shiftleft(F.coalesce(coord, F.lit(0)), TIE_BITS) + tiebreaker
            for coord in scaled_coords
        ]
    )
    coords_df = _with_copy_numbers(rows.drop(*axes), max_group_bytes).join(
        groups_df.hint("rebalance"), "digest"
    )
    points_df = checkpointed(
        coords_df.withColumns({"keys": keys, "node": F.lit(0)}).drop("weight", *axes)
    )

    sharded_df = _descend(
        points_df, shards, CUT_TOLERANCE * total_bytes / shards
    ).withColumnRenamed("node", "shard")
    return (
        _with_slots(sharded_df, n_rows // shards)
        .select(*RESULT_COLUMNS, *passthrough_cols)
        .withColumnsRenamed(passthrough_cols)
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write `docs` with their slots to a new Parquet table partitioned by `shard`, with each file sorted by `slot`.

    Rows with the same id and text are written as copies of one of them. Existing `shard` and `slot` columns are replaced.
    """
    join_key = F.struct("doc_id", digest(_text()).alias("digest")).alias("key")
    content_df = (
        docs.drop("shard", "slot")
        .select(join_key, F.struct("*").alias("row"))
        .dropDuplicates(["key"])
    )
    assignments_df = manifest.select(
        F.struct("doc_id", "digest").alias("key"), "shard", "slot"
    )
    sharded_df = assignments_df.join(content_df, "key").select("row.*", "shard", "slot")
    partitioned_df = sharded_df.repartition(
        "shard", F.floor(F.col("slot") / ROWS_PER_STRIPE)
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
