"""Proximity graphs over geographic points within a given distance of each other.

Points are converted to 3D Cartesian coordinates, avoiding special cases at the poles and the date
line, and bucketed into grid cubes small enough that all points in a cube are within range. A dense
area therefore needs only one edge per point, and only one edge is needed between two cubes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    xxhash64,
)

from turnout.operators.skew import skew_safe_join, repartition_by_keys
from turnout.sources.scratch import materialize

EARTH_RADIUS_M = 6_371_000

_AXES = ("x", "y", "z")

# The neighbour join is keyed on blocks of this many cubes per side, which bounds the rows per key.
_CUBES_PER_BLOCK = 8

# Approximate number of one cube's points per join key when two cubes are compared point by point.
_POINTS_PER_TILE = 2_000


def build_proximity_edges(points: DataFrame, radius_m: float) -> DataFrame:
    """Build edges ``a``, ``b`` connecting exactly the points reachable by hops within ``radius_m``.

    ``points`` has a unique ``node``, and ``lat`` and ``lon`` in degrees. ``radius_m`` is in metres.
    """
    max_chord = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    cube_size = 0.999 * max_chord / math.sqrt(3)
    grid_points = materialize(_assign_cubes(points, cube_size), "points")
    cubes = materialize(
        grid_points.groupBy("cube").agg(
            F.min(struct("node", "at")).alias("head"),
            struct(*(F.min(f"at.{axis}").alias(axis) for axis in _AXES)).alias("low"),
            struct(*(F.max(f"at.{axis}").alias(axis) for axis in _AXES)).alias("high"),
            ceil(count("*") / _POINTS_PER_TILE).alias("tiles"),
        ),
        "cubes",
    )
    intra_cube_edges = skew_safe_join(
        grid_points, cubes.select("cube", "head"), ["cube"]
    )

    cube_pairs = materialize(
        _find_nearby_cube_pairs(cubes, max_chord, cube_size * _CUBES_PER_BLOCK),
        "near-cubes",
    )
    left_head = col("one.head.at")
    right_head = col("other.head.at")
    heads_in_range = (
        _min_box_distance(left_head, left_head, right_head, right_head) <= max_chord
    )
    return (
        intra_cube_edges.select("node", "head.node")
        .union(
            cube_pairs.filter(heads_in_range).select("one.head.node", "other.head.node")
        )
        .union(
            _link_by_points(cube_pairs.filter(~heads_in_range), grid_points, max_chord)
        )
        .toDF("a", "b")
    )


def _assign_cubes(points: DataFrame, cube_size: float) -> DataFrame:
    lat, lon = radians("lat"), radians("lon")
    unit_vector = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    position = struct(
        *((EARTH_RADIUS_M * unit_vector[axis]).alias(axis) for axis in _AXES)
    )
    cube = struct(*(floor(col(f"at.{axis}") / cube_size).alias(axis) for axis in _AXES))
    return points.select("node", position.alias("at")).withColumn("cube", cube)


def _min_box_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the minimum distance between two bounding boxes. For a point, pass equal corners."""
    gaps = [
        greatest(low[axis] - other_high[axis], other_low[axis] - high[axis], lit(0.0))
        for axis in _AXES
    ]
    return sqrt(sum(gap * gap for gap in gaps))


def _find_nearby_cube_pairs(
    cubes: DataFrame, max_chord: float, block_size: float
) -> DataFrame:
    """Find cube pairs ``one``, ``other`` whose points' bounding boxes are within ``max_chord``."""
    left = cubes.select(
        struct("*").alias("one"),
        *(floor(col(f"low.{axis}") / block_size).alias(axis) for axis in _AXES),
    )
    right = cubes.select(struct("*").alias("other"))
    for axis in _AXES:
        first_block = floor(
            (col(f"other.low.{axis}") - max_chord - block_size / _CUBES_PER_BLOCK)
            / block_size
        )
        last_block = floor((col(f"other.high.{axis}") + max_chord) / block_size)
        right = right.withColumn(axis, explode(sequence(first_block, last_block)))
    corners = (col(name) for name in ("one.low", "one.high", "other.low", "other.high"))
    return (
        left.join(right, list(_AXES))
        .filter(
            (col("one.head.node") < col("other.head.node"))
            & (_min_box_distance(*corners) <= max_chord)
        )
        .select("one", "other")
    )


def _link_by_points(
    cube_pairs: DataFrame, grid_points: DataFrame, max_chord: float
) -> DataFrame:
    """Link cube pairs by comparing distinct positions in range of the other cube's bounding box."""
    positions = grid_points.select("cube", "at").distinct()

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        pairs = cube_pairs.withColumn("cube", col(f"{side}.cube"))
        pos, box = col("at"), col(other_side)
        joined = skew_safe_join(positions, pairs, ["cube"])
        return joined.filter(
            _min_box_distance(pos, pos, box["low"], box["high"]) <= max_chord
        ).select(
            col("one.head.node").alias("a"),
            col("other.head.node").alias("b"),
            "one.tiles",
            pos.alias(side),
        )

    left = get_candidate_points("one", "other").withColumn(
        "tile", pmod(xxhash64("one"), col("tiles"))
    )
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    right = get_candidate_points("other", "one").select("a", "b", all_tiles, "other")
    left_pos, right_pos = col("one"), col("other")
    join_conditions = [
        col("a") == col("other_a"),
        col("b") == col("other_b"),
        col("tile") == col("other_tile"),
        _min_box_distance(left_pos, left_pos, right_pos, right_pos) <= max_chord,
    ]
    right = right.toDF("other_a", "other_b", "other_tile", "other")
    return (
        repartition_by_keys(left, "a", "b", "tile")
        .join(right, join_conditions, "left_semi")
        .select("a", "b")
    )
