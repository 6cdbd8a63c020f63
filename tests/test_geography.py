import numpy as np
import pytest

from plinth.operators import facilities, nearest
from plinth.operators.nearest import nearest_points
from plinth.plans.featurize import get_or_build_facilities
from plinth.plans.workspace import Workspace
from tests.support import NAN, create_df, collect_rows, write_inputs, write_table

SITE_SCHEMA = "row_id bigint, scope string, lat double, lon double"
POINT_SCHEMA = (
    "scope string, kind string, point_id bigint, name string, lat double, lon double"
)
LISTING_SCHEMA = "row_id bigint, city string, lat double, lng double"


def great_circle_km(lat, lon, lats, lons):
    lat, lon, lats, lons = map(np.radians, (lat, lon, lats, lons))
    haversine = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def generate_skewed_coordinates(rng, n: int) -> list[list[float]]:
    """Generate a dense cluster and a few country-wide outliers, with about a third of all points at one coordinate."""
    cluster = rng.normal([28.5, 77.0], 0.02, (n, 2))
    outliers = rng.uniform([8, 68], [37, 97], (n // 10, 2))
    return [*cluster.tolist(), *outliers.tolist(), *[[28.5, 77.0]] * (n // 2)]


@pytest.mark.parametrize(
    "limits",
    [{}, {"points_per_tile": 40, "sites_per_block": 25}],
    ids=["one tile", "many tiles"],
)
def test_nearest_points_matches_brute_force_search(spark, limits):
    rng = np.random.default_rng(5)
    sites = [
        (n, "abc"[n % 3], *coords)
        for n, coords in enumerate(generate_skewed_coordinates(rng, 300))
    ]
    points = [
        ("ab"[n % 2], "common", 1000 - n, "x", *coords)
        for n, coords in enumerate(generate_skewed_coordinates(rng, 400))
    ]
    points.append(("a", "rare", 1, "far away", 9.0, 96.0))

    expected = {}
    for scope, kind in {point[:2] for point in points}:
        ids, lats, lons = np.array(
            sorted(
                (point[2], *point[4:]) for point in points if point[:2] == (scope, kind)
            )
        ).T
        for row_id, _, lat, lon in (site for site in sites if site[1] == scope):
            distances = great_circle_km(lat, lon, lats, lons)
            expected[row_id, kind] = (
                ids[distances.argmin()],
                pytest.approx(distances.min(), abs=1e-9),
            )

    actual = nearest_points(
        create_df(spark, SITE_SCHEMA, sites),
        create_df(spark, POINT_SCHEMA, points),
        **limits,
    ).collect()
    assert len(actual) == len(expected)
    assert {
        (row.row_id, row.kind): (row.point_id, row.dist_km) for row in actual
    } == expected


def test_point_in_dense_tile_is_compared_with_few_of_its_64_child_tiles(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    fanout_stats = []
    original = nearest._contenders

    def record_fanout(candidates_df, boxes_df, level):
        pairs_df = original(candidates_df, boxes_df, level)
        fanout_stats.append(
            (boxes_df.count(), pairs_df.count() / candidates_df.count())
        )
        return pairs_df

    monkeypatch.setattr(nearest, "_contenders", record_fanout)
    site_coords, point_coords = (
        rng.uniform([26, 76], [30, 80], (count, 2)) for count in (2_000, 20_000)
    )
    sites_df = create_df(
        spark, SITE_SCHEMA, [(n, "a", *coords) for n, coords in enumerate(site_coords)]
    )
    points_df = create_df(
        spark,
        POINT_SCHEMA,
        [("a", "park", n, "x", *coords) for n, coords in enumerate(point_coords)],
    )
    actual = collect_rows(
        nearest_points(sites_df, points_df, points_per_tile=5_000), "point_id"
    )
    assert actual == [
        great_circle_km(*coords, *point_coords.T).argmin() for coords in site_coords
    ]
    assert fanout_stats[-1][0] == 64 and fanout_stats[-1][1] < 8


def node(
    point_id: int,
    lat: float | None,
    lon: float | None,
    center: dict | None = None,
    **tags: str,
) -> dict:
    location = {"lat": lat, "lon": lon, "center": center}
    return {
        "point_id": point_id,
        "element_type": "node",
        **location,
        "tags": tags or None,
    }


MAP_ELEMENTS = [
    node(
        1,
        18.51,
        73.8,
        amenity="university;hospital",
        name="",
        name_en="Teaching Hospital",
    ),
    node(2, NAN, 0.0, {"lat": 18.5, "lon": 73.81}, leisure="garden"),
    node(3, 18.5, 73.8, station="subway"),
    node(4, 18.5, 73.8, amenity="Police"),
    node(5, 18.59, 73.8, shop="supermarket", name="Big Basket"),
    node(6, 18.61, 73.8, station="metro", railway="station"),
    node(7, None, None, amenity="clinic"),
    node(8, 18.5, 73.8),
]


@pytest.fixture(scope="module")
def listings(spark):
    return create_df(
        spark,
        LISTING_SCHEMA,
        [(1, "pune", 18.5, 73.8), (2, "pune", 0.0, 0.0), (3, "kota", 25.2, 75.8)],
    )


def test_distances_are_uncapped_but_scoped_to_city(spark, listings):
    facilities_df = facilities.facilities_in_extents(
        facilities.city_extents(listings),
        create_df(spark, "map_points", MAP_ELEMENTS * 2),
    )
    assert collect_rows(facilities_df.select("kind", "point_id")) == [
        ("hospital", 1),
        ("market", 5),
        ("park", 2),
        ("school", 1),
    ]
    distances_df = facilities.with_distances(listings, facilities_df)
    distances = collect_rows(
        distances_df,
        "dist_hospital_km",
        "dist_park_km",
        "dist_market_km",
        "dist_metro_km",
    )
    assert distances == [(1.112, 1.054, 10.008, -1), (-1, -1, -1, -1), (-1, -1, -1, -1)]


def test_returns_only_facilities_within_search_radius(spark, listings):
    nearest_df = facilities.nearest_within_reach(
        listings, create_df(spark, "map_points", MAP_ELEMENTS * 2)
    )
    assert sorted(collect_rows(nearest_df)) == [
        (1, "hospital", 1, "Teaching Hospital", 1.112),
        (1, "park", 2, "Park", 1.054),
        (1, "school", 1, "Teaching Hospital", 1.112),
    ]


def test_grid_misses_no_facility_within_radius_and_uses_few_cells_per_facility(spark):
    rng = np.random.default_rng(7)
    listing_coords = rng.uniform([36.4, 76], [37, 76.6], (400, 2))
    station_coords = rng.uniform([36.3, 75.9], [37.1, 76.7], (60, 2))
    # Shift every other longitude east by 360 degrees to exercise wraparound.
    tags = {"station": "metro", "railway": "station"}
    stations = [
        node(n, lat, lon + 360 * (n % 2), **tags)
        for n, (lat, lon) in enumerate(station_coords)
    ]
    points_df = create_df(spark, "map_points", stations)
    listings_df = create_df(
        spark,
        LISTING_SCHEMA,
        [(n, "", *coords) for n, coords in enumerate(listing_coords)],
    )
    nearest_df = facilities.nearest_within_reach(listings_df, points_df)
    distances = [
        great_circle_km(*coords, *station_coords.T) for coords in listing_coords
    ]
    assert collect_rows(nearest_df, "row_id", "point_id") == [
        (n, km.argmin()) for n, km in enumerate(distances) if km.min() <= 5
    ]
    grid_cells = facilities.explode_to_grid_cells(
        facilities.label_points(points_df)
    ).toPandas()
    assert (
        grid_cells.point_id.value_counts().max() <= 4
        and grid_cells.scope.nunique() > 30
    )


def test_empty_map_leaves_all_distances_unknown(spark, listings):
    facilities_df = facilities.facilities_in_extents(
        facilities.city_extents(listings), create_df(spark, "map_points", [])
    )
    assert collect_rows(
        facilities.with_distances(listings, facilities_df), "dist_park_km"
    ) == [-1, -1, -1]


def test_cached_facilities_are_reused_until_map_changes(
    spark, data, tmp_path, listings
):
    workspace = Workspace(
        spark,
        write_inputs(tmp_path / "in", data, map_points=MAP_ELEMENTS),
        tmp_path / "out",
    )
    assert [get_or_build_facilities(workspace, listings).count() for _ in range(2)] == [
        4,
        4,
    ]
    assert workspace.table("facilities").version() == 1
    write_table(tmp_path / "in" / "map_points.parquet", "map_points", MAP_ELEMENTS[:1])
    assert get_or_build_facilities(workspace, listings).count() == 2
