"""Exact nearest-neighbour join on the sphere, without a cross join of sites and points.

A fixed grid has two problems at scale: a cell in a city centre holds millions of points, and a remote
site has none in any nearby cell. Instead, the map is partitioned into tiles, and each tile keeps only
the points that could be the nearest for one of its sites. A point is pruned when another is closer
everywhere in the bounding box of the tile's sites, which is the filtering test of Kanungo et al.,
"An efficient k-means clustering algorithm" (2002). A tile that still has too many points is recursively
split into 64 child tiles. The test is first applied to bounding boxes of points, so each point is checked
only against a few nearby tiles. Each site is then compared with the bounded candidate list of one tile, in
blocks of a bounded number of sites, so neither dense clusters nor duplicate coordinates cause task skew.

Locations are represented as unit vectors (x, y, z), so the nearest one has the largest dot product.
"""

import sys
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, PandasCogroupedOps

from plinth.functions.sql import (
    Sql,
    array,
    derive_columns,
    lit,
    project,
    struct,
    aggregate_by,
)
from plinth.operators.ordering import first_per_key
from plinth.sources.scratch import materialize_for_join, stash

EARTH_RADIUS_KM = 6371.0

POINTS_PER_TILE = 131_072
SITES_PER_BLOCK = 32_768

# Small enough for a batch of dot products to fit in a CPU core's cache.
_MAX_COMPARISONS_PER_BATCH = 65_536

# Tile width in degrees per level: the whole world, then 4 degrees, then divided by 8 down to 20 cm.
_TILE_DEGREES = (512.0, *(4.0 / 8**level for level in range(8)))

# Points are grouped into patches, each with a bounding box. This many patches span one side of a tile.
_PATCHES_PER_SIDE = 4

# Dot products within this tolerance may differ only by floating-point error.
_TOLERANCE = 4e-15

_POINT_COLUMNS = ("scope", "tile", "kind", "point_id", "name", "lat", "lon")
_UNIT_VECTOR = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}

# Serialize this module with each task, so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_points(
    sites: DataFrame,
    points: DataFrame,
    points_per_tile: int = POINTS_PER_TILE,
    sites_per_block: int = SITES_PER_BLOCK,
) -> DataFrame:
    """For each site, find the nearest point of each kind in the same `scope`.

    `sites` has row_id, scope, lat and lon; `points` has scope, kind, point_id, name, lat and lon.
    The result has row_id, kind, point_id, name and the unrounded great-circle `dist_km`. Ties are
    broken by the lowest point_id, then by name.
    """
    blocks = _blocks(sites, points, points_per_tile, sites_per_block)
    schema = "row_id bigint, kind string, point_id bigint, name string, dist_km double"
    return blocks.applyInArrow(_search_block, schema)


def nearest_distances(
    sites: DataFrame, points: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Like `nearest_points`, but pivoted to one row per site. `columns` maps each kind to its distance column."""

    def compute_distances(sites: pa.Table, points: pa.Table) -> pa.Table:
        matches = _search_block(sites, points)
        by_kind = {
            column: matches["dist_km"].filter(pc.equal(matches["kind"], kind))
            for kind, column in columns.items()
        }
        null_distances = pa.nulls(sites.num_rows, pa.float64())
        distances = {
            column: km if len(km) else null_distances for column, km in by_kind.items()
        }
        return pa.table({"row_id": sites["row_id"], **distances})

    schema = ", ".join(
        ["row_id bigint", *(f"{column} double" for column in columns.values())]
    )
    return _blocks(sites, points, POINTS_PER_TILE, SITES_PER_BLOCK).applyInArrow(
        compute_distances, schema
    )


def _blocks(
    sites: DataFrame, points: DataFrame, points_per_tile: int, sites_per_block: int
) -> PandasCogroupedOps:
    """Split the sites into blocks and cogroup each block with the candidate points of its tile."""
    unique_points = first_per_key(
        points, ["scope", "kind", "lat", "lon"], ["point_id", "name"]
    )
    tiles, candidates, depth = _build_tiles(sites, unique_points, points_per_tile)
    tiles = project(tiles, "scope", "tile", blocks=f"ceil(n_sites / {sites_per_block})")

    tiled_sites = derive_columns(
        sites, tile=f"explode({array(map(_tile_id, range(depth + 1)))})"
    ).join(tiles, ["scope", "tile"])
    site_blocks = project(
        tiled_sites,
        "scope",
        "tile",
        "row_id",
        "lat",
        "lon",
        block="pmod(xxhash64(row_id), blocks)",
    )
    point_blocks = project(
        candidates.join(tiles, ["scope", "tile"]),
        *_POINT_COLUMNS,
        block="explode(sequence(0L, blocks - 1))",
    )
    block_keys = ["scope", "tile", "block"]
    return site_blocks.groupBy(*block_keys).cogroup(point_blocks.groupBy(*block_keys))


def _tile_id(level: int) -> Sql:
    """Return the ID of the tile that contains a site at `level`. IDs are unique across levels."""
    width = lit(_TILE_DEGREES[level])
    return f"shiftleft(floor((lat + 90) / {width}), 33) | shiftleft(floor((lon + 180) / {width}), 4) | {level}"


def _build_tiles(
    sites: DataFrame, points: DataFrame, points_per_tile: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the leaf tiles with their `n_sites`, the candidate points by tile, and the deepest level used."""
    candidates = stash(project(derive_columns(points, tile="0L"), *_POINT_COLUMNS))
    boxes = aggregate_by(
        derive_columns(sites, tile=_tile_id(0)), ["scope", "tile"], n_sites="count(*)"
    )
    all_tiles, all_candidates = [], []
    for level in range(len(_TILE_DEGREES)):
        counts = aggregate_by(candidates, ["scope", "tile"], n_points="count(*)")
        tiles = materialize_for_join(
            counts.join(boxes.select("scope", "tile", "n_sites"), ["scope", "tile"])
        )
        needs_split = (
            f"n_points > {points_per_tile} AND {level + 1 < len(_TILE_DEGREES)}"
        )
        all_tiles.append(tiles.where(f"NOT ({needs_split})"))
        all_candidates.append(candidates)
        tiles_to_split = tiles.where(needs_split)
        if tiles_to_split.isEmpty():
            break
        boxes = materialize_for_join(_child_boxes(sites, tiles_to_split, level + 1))
        candidates = stash(_propagate_candidates(candidates, boxes, level + 1))

    tiles, candidates = (
        reduce(DataFrame.unionByName, dfs) for dfs in (all_tiles, all_candidates)
    )
    return materialize_for_join(tiles) if level else tiles, candidates, level


def _child_boxes(sites: DataFrame, parents: DataFrame, level: int) -> DataFrame:
    """Compute the bounding box of the sites in each tile at `level` whose parent is in `parents`."""
    tiled_sites = derive_columns(
        sites, parent=_tile_id(level - 1), tile=_tile_id(level), **_UNIT_VECTOR
    )
    sites_in_parents = tiled_sites.join(
        project(parents, "scope", parent="tile"), ["scope", "parent"], "left_semi"
    )
    bounds = {
        f"{axis}_{agg}": f"{agg}({axis})"
        for axis in _UNIT_VECTOR
        for agg in ("min", "max")
    }
    return aggregate_by(
        sites_in_parents, ["scope", "parent", "tile"], n_sites="count(*)", **bounds
    )


def _propagate_candidates(
    candidates: DataFrame, boxes: DataFrame, level: int
) -> DataFrame:
    """Propagate each parent tile's points to the child tiles in which they can still be the nearest.

    A point is kept if some corner of the tile's bounding box is at least as close to it as to the
    tile's reference point (`rival`) of the same kind.
    """
    max_margin = " + ".join(
        f"greatest({axis}_min * ({axis} - rival.{axis}), {axis}_max * ({axis} - rival.{axis}))"
        for axis in _UNIT_VECTOR
    )
    return project(
        _contenders(candidates, boxes, level).where(
            f"{max_margin} >= {lit(-_TOLERANCE)}"
        ),
        *_POINT_COLUMNS,
    )


def _contenders(candidates: DataFrame, boxes: DataFrame, level: int) -> DataFrame:
    """Join each point to the bounding box and `rival` of every child tile that does not prune its whole patch.

    `rival` is the reference point for pruning. Any point is valid, so it is chosen from one representative
    per patch, as the nearest to the centre of the box. Squared distance is a sum over axes, so the corner
    most favourable to a patch can be found for each axis independently.
    """
    width = lit(_TILE_DEGREES[level] / _PATCHES_PER_SIDE)
    patch_keys = ["scope", "parent", "kind", "patch"]
    patch_id = f"xxhash64(floor(lat / {width}), floor(lon / {width}))"
    points = derive_columns(
        candidates.withColumnRenamed("tile", "parent"), **_UNIT_VECTOR, patch=patch_id
    )
    corners = {
        agg: struct(**{axis: f"{agg}({axis})" for axis in _UNIT_VECTOR})
        for agg in ("min", "max")
    }
    patches = aggregate_by(
        points,
        patch_keys,
        at="min(struct(x, y, z))",
        low=corners["min"],
        high=corners["max"],
    )

    def axis_margin(axis: str, corner: Sql) -> Sql:
        patch_distance = f"greatest(low.{axis} - {corner}, {corner} - high.{axis}, 0)"
        return f"pow({corner} - rival.{axis}, 2) - pow({patch_distance}, 2)"

    centre_similarity = " + ".join(
        f"at.{axis} * ({axis}_min + {axis}_max)" for axis in _UNIT_VECTOR
    )
    reference_point = (
        f"max_by(at, {centre_similarity}) OVER (PARTITION BY scope, tile, kind)"
    )
    max_margin = " + ".join(
        f"greatest({axis_margin(axis, f'{axis}_min')}, {axis_margin(axis, f'{axis}_max')})"
        for axis in "xyz"
    )
    patch_tile_pairs = derive_columns(
        patches.join(boxes, ["scope", "parent"]), rival=reference_point
    )
    candidate_pairs = patch_tile_pairs.where(
        f"{max_margin} >= {lit(-4 * _TOLERANCE)}"
    ).drop("at", "low", "high", "n_sites")
    return points.join(materialize_for_join(candidate_pairs), patch_keys)


def _search_block(sites: pa.Table, points: pa.Table) -> pa.Table:
    """Find the nearest candidate point of each kind for every site in a block."""
    points = points.sort_by([("point_id", "ascending"), ("name", "ascending")])
    site_radians = _to_radians(sites)
    point_radians = _to_radians(points)
    results = []
    for kind in pc.unique(points["kind"]):
        kind_indices = np.flatnonzero(pc.equal(points["kind"], kind))
        nearest, distance = _find_nearest(site_radians, point_radians[kind_indices])
        matches = points.select(["kind", "point_id", "name"]).take(
            kind_indices[nearest]
        )
        results.append(
            matches.add_column(0, "row_id", sites["row_id"]).append_column(
                "dist_km", pa.array(distance)
            )
        )
    return pa.concat_tables(results)


def _find_nearest(
    sites: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each site's nearest point (the lowest on ties) and its distance in km.

    Dot products produce a shortlist cheaply. The haversine formula, which stays precise at short
    distances, then ranks the points whose dot products are tied within tolerance.
    """
    pairs = _shortlist_candidates(
        _unit_vectors(sites),
        _unit_vectors(points),
        np.arange(len(sites)),
        np.arange(len(points)),
    )
    site_idx, point_idx = map(np.concatenate, zip(*pairs))

    hav_lat, hav_lon = (np.sin((points[point_idx] - sites[site_idx]) / 2) ** 2).T
    haversine = (
        hav_lat + np.cos(sites[site_idx, 0]) * np.cos(points[point_idx, 0]) * hav_lon
    )
    distance = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(0, 1)))
    order = np.lexsort((point_idx, distance, site_idx))
    best = order[np.searchsorted(site_idx[order], np.arange(len(sites)))]
    return point_idx[best], distance[best]


def _shortlist_candidates(
    sites: np.ndarray,
    points: np.ndarray,
    site_indices: np.ndarray,
    point_indices: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of sites and their nearest points, including all ties within tolerance.

    Recursively bisects the sites and prunes the points with the same test as for tiles, until few enough
    remain for a brute-force comparison.
    """
    low, high = sites.min(axis=1), sites.max(axis=1)
    deltas = points - points[:, [((low + high) @ points).argmax()]]
    candidate_idx = np.flatnonzero(
        high @ deltas.clip(min=0) + low @ deltas.clip(max=0) >= -_TOLERANCE
    )
    points = points.take(candidate_idx, axis=1)
    point_indices = point_indices[candidate_idx]
    if (
        len(site_indices) == 1
        or len(site_indices) * len(point_indices) <= _MAX_COMPARISONS_PER_BATCH
    ):
        dots = points.T @ sites
        point_idx, site_idx = np.divmod(
            np.flatnonzero(dots >= dots.max(axis=0) - _TOLERANCE), len(site_indices)
        )
        yield site_indices[site_idx], point_indices[point_idx]
        return
    middle = len(site_indices) // 2
    for half in np.split(
        np.argpartition(sites[(high - low).argmax()], middle), [middle]
    ):
        yield from _shortlist_candidates(
            sites.take(half, axis=1), points, site_indices[half], point_indices
        )


def _to_radians(places: pa.Table) -> np.ndarray:
    return np.radians(
        np.column_stack([places["lat"].to_numpy(), places["lon"].to_numpy()])
    )


def _unit_vectors(angles: np.ndarray) -> np.ndarray:
    """Convert (lat, lon) pairs in radians to unit vectors, with one column per location."""
    lat, lon = angles.T
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
