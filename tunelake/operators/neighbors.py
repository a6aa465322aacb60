"""Approximate nearest neighbor search in low dimensions using Z-order curves.

A space-filling curve mostly preserves locality, and curves with different rotations and shifts miss
different neighbors. Each point is compared with a fixed number of candidates, so dense regions and
duplicate points cost no more than sparse regions.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tunelake.operators.ranking import rank_all

_CODE_BITS = 60
_POINTS_PER_BLOCK = 1_024
_CANDIDATES_PER_NEIGHBOR = 6


def nearest_neighbors(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    count: int,
    num_curves: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Find `count` approximate neighbors per `key`, with each one's exact Euclidean `distance`."""
    norm = F.sqrt(sum(F.col(name) ** 2 for name in coordinates))
    num_points, radius = points.agg(F.count("*"), F.max(norm)).first()
    encoded = _add_curve_codes(
        points.select(key, *coordinates), coordinates, radius or 1.0, num_curves, seed
    )
    ranked = rank_all(encoded, ["curve"], ["code", key])

    # Merge the remainder into the last block so that every point has enough candidates.
    last_block = max(num_points // _POINTS_PER_BLOCK - 1, 0)
    block = F.least(
        F.floor((F.col("position") - 1) / _POINTS_PER_BLOCK), F.lit(last_block)
    )
    key_type = points.schema[key].dataType
    schema = (
        StructType()
        .add(key, key_type)
        .add("neighbor", key_type)
        .add("distance", DoubleType())
    )
    closest = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "neighbor"))), 1, count
    )
    return (
        ranked.withColumn("block", block)
        .groupBy("curve", "block")
        .applyInArrow(_make_block_search(key, coordinates, count), schema)
        .groupBy(key)
        .agg(closest.alias("closest"))
        .select(key, F.inline("closest"))
        .select(*schema.names)
    )


def _make_block_search(key: str, coordinates: Sequence[str], count: int) -> Callable:
    half_window = _CANDIDATES_PER_NEIGHBOR * count

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        points = np.column_stack([block[name] for name in coordinates])
        candidates = (
            np.arange(len(points))[:, None] + np.r_[-half_window:0, 1 : half_window + 1]
        )
        distances = np.linalg.norm(
            points[candidates % len(points)] - points[:, None], axis=2
        )
        distances[(candidates < 0) | (candidates >= len(points))] = np.inf
        np.put_along_axis(
            distances, np.argsort(distances, kind="stable")[:, count:], np.inf, 1
        )
        nearest_idx = np.nonzero(np.isfinite(distances))
        keys = block[key].take(nearest_idx[0])
        neighbors = block[key].take(candidates[nearest_idx])
        return pa.table(
            {key: keys, "neighbor": neighbors, "distance": distances[nearest_idx]}
        )

    return search_block


def _add_curve_codes(
    points: DataFrame,
    coordinates: Sequence[str],
    radius: float,
    num_curves: int,
    seed: int,
) -> DataFrame:
    """Return one row per point and `curve`, with the point's Z-order (Morton) `code`."""
    rng = np.random.default_rng(seed)
    dimensions = len(coordinates)
    bits_per_axis = _CODE_BITS // dimensions
    cells_per_unit = (2**bits_per_axis - 1) / (4 * radius)

    def map_to_random_grid() -> Column:
        rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
        shifts = rng.uniform(radius, 3 * radius, dimensions)
        transformed = (
            sum(weight * F.col(name) for weight, name in zip(axis, coordinates)) + shift
            for axis, shift in zip(rotation.tolist(), shifts.tolist())
        )
        return F.array(*(F.floor(value * cells_per_unit) for value in transformed))

    interleave_sql = " | ".join(
        f"((cell[{axis}] >> {bit} & 1) << {bit * dimensions + axis})"
        for bit in range(bits_per_axis)
        for axis in range(dimensions)
    )
    cells = F.posexplode(
        F.array(*(map_to_random_grid() for _ in range(num_curves)))
    ).alias("curve", "cell")
    return (
        points.select("*", cells)
        .withColumn("code", F.expr(interleave_sql))
        .drop("cell")
    )
