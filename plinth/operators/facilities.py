"""Extract facilities such as hospitals and schools from map data and compute their distances to listings."""

from pyspark.sql import DataFrame

from plinth.domain import DISTANCE_FEATURES, UNKNOWN_DISTANCE
from plinth.functions.numbers import is_finite, within
from plinth.functions.sql import (
    array,
    case_when,
    derive_columns,
    lit,
    is_in,
    project,
    aggregate_by,
    translate,
)
from plinth.functions.text import contains_any
from plinth.operators.cleaning import COUNTRY_BBOX
from plinth.operators.nearest import EARTH_RADIUS_KM, nearest_distances, nearest_points
from plinth.sources.scratch import materialize_for_join

# Facility kind -> predicate on the map tags. A point may match several kinds.
FACILITY_KINDS = {
    "hospital": contains_any("tags.amenity", ("hospital", "clinic", "doctors")),
    "school": contains_any("tags.amenity", ("school", "college", "university")),
    "police": "tags.amenity = 'police'",
    "market": contains_any("tags.shop", ("market", "mall", "convenience")),
    "park": contains_any(
        "tags.leisure", ("park", "garden", "playground", "recreation_ground")
    ),
    "metro": f"{contains_any('tags.station', ('subway', 'metro'))} AND tags.railway = 'station'",
}

# Search radius per facility kind, based on how far people are willing to travel.
SEARCH_RADIUS_KM = {
    "hospital": 3.0,
    "school": 2.0,
    "police": 3.0,
    "market": 1.5,
    "park": 2.0,
    "metro": 5.0,
}

# Grid cell size (14 km or less), chosen so that a facility's search radius overlaps at most four cells.
GRID_CELL_DEGREES = 0.125

# Padding around a city's outermost listings, in degrees.
EXTENT_MARGIN = 0.1

DISTANCE_DECIMALS = 3

HAS_VALID_COORDINATES = " AND ".join(
    within(axis, *bounds) for axis, bounds in COUNTRY_BBOX.items()
)


def label_points(points: DataFrame) -> DataFrame:
    """Return one row per map point with coordinates and matching kind. Polygons such as parks use their center."""
    coordinates = {
        axis: case_when(
            (f"{value} != 0 AND {is_finite(value)}", value)
            for value in (axis, f"center.{axis}")
        )
        for axis in ("lat", "lon")
    }
    located_df = derive_columns(points, **coordinates).filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )
    kinds = array(
        f"if({predicate}, {lit(kind)}, NULL)"
        for kind, predicate in FACILITY_KINDS.items()
    )
    name = case_when(
        ((f"{tag} != ''", tag) for tag in ("tags.name", "tags.name_en")),
        "initcap(kind)",
    )
    labeled_df = derive_columns(located_df, kind=f"explode({kinds})").filter(
        "kind IS NOT NULL"
    )
    return project(
        labeled_df, "kind", "element_type", "point_id", "lat", "lon", name=name
    )


def city_extents(listings: DataFrame) -> DataFrame:
    """Return the padded bounding box of each city's listings, ignoring invalid coordinates."""
    margin = lit(EXTENT_MARGIN)
    return aggregate_by(
        listings.filter(HAS_VALID_COORDINATES),
        ["city"],
        south=f"min(lat) - {margin}",
        north=f"max(lat) + {margin}",
        west=f"min(lng) - {margin}",
        east=f"max(lng) + {margin}",
    )


def facilities_in_extents(extents: DataFrame, points: DataFrame) -> DataFrame:
    """Return the distinct facilities inside each city's extent. Extents may overlap.

    Points and extents are binned into one-degree grid cells so they can be matched with an equi-join.
    """
    grid_rows_df = derive_columns(
        extents, square_lat="explode(sequence(floor(south), floor(north)))"
    )
    grid_cells_df = derive_columns(
        grid_rows_df, square_lon="explode(sequence(floor(west), floor(east)))"
    )
    facilities = derive_columns(
        label_points(points), square_lat="floor(lat)", square_lon="floor(lon)"
    )
    return (
        facilities.join(
            materialize_for_join(grid_cells_df), ["square_lat", "square_lon"]
        )
        .filter("lat >= south AND lat <= north AND lon >= west AND lon <= east")
        .select("city", "kind", "element_type", "point_id", "lat", "lon")
        .distinct()
    )


def with_distances(listings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add the distance in km to the city's nearest facility of each kind, with no radius limit, or -1 if there is none."""
    filtered_df = facilities.filter(is_in("kind", DISTANCE_FEATURES))
    points = project(
        filtered_df, "kind", "point_id", "lat", "lon", scope="city", name="''"
    )
    distances_df = nearest_distances(
        _to_sites(listings, scope="city"), points, DISTANCE_FEATURES
    )
    return derive_columns(
        listings.drop(*DISTANCE_FEATURES.values()).join(distances_df, "row_id", "left"),
        **{
            name: f"coalesce({_round_distance(name)}, {lit(UNKNOWN_DISTANCE)})"
            for name in DISTANCE_FEATURES.values()
        },
    )


def nearest_within_reach(listings: DataFrame, points: DataFrame) -> DataFrame:
    """Find each listing's nearest facility of each kind within the search radius, regardless of city.

    Each listing with valid coordinates maps to one grid cell and joins only to facilities whose radius overlaps it.
    """
    sites = _to_sites(
        listings, scope=_grid_cell_id(_grid_index("lat"), _grid_index("lng"))
    )
    nearest_df = nearest_points(sites, explode_to_grid_cells(label_points(points)))
    return derive_columns(
        nearest_df.filter(f"dist_km <= {translate('kind', SEARCH_RADIUS_KM)}"),
        dist_km=_round_distance("dist_km"),
    )


def explode_to_grid_cells(facilities: DataFrame) -> DataFrame:
    """Return one row per facility and grid cell (`scope`) that its search radius may overlap, in or near the country."""
    (south, north), (west, east) = COUNTRY_BBOX.values()
    # Normalize coordinates, since out-of-range angles still identify a point on the globe.
    normalized_df = derive_columns(
        facilities,
        northing="degrees(asin(sin(radians(lat))))",
        easting="degrees(atan2(cos(radians(lat)) * sin(radians(lon)), cos(radians(lat)) * cos(radians(lon))))",
    ).filter(
        f"{within('northing', south - 1, north + 1)} AND {within('easting', west - 1, east + 1)}"
    )

    def explode_grid_indices(center: str, radius: str) -> str:
        return f"explode(sequence({_grid_index(f'{center} - {radius}')}, {_grid_index(f'{center} + {radius}')}))"

    radius_degrees = f"1.001 * degrees({translate('kind', SEARCH_RADIUS_KM)} / {lit(EARTH_RADIUS_KM)})"
    grid_rows_df = derive_columns(
        normalized_df, square_row=explode_grid_indices("northing", radius_degrees)
    )
    grid_cells_df = derive_columns(
        grid_rows_df,
        square_column=explode_grid_indices(
            "easting", f"{radius_degrees} / cos(radians(northing))"
        ),
    )
    return project(
        grid_cells_df,
        "kind",
        "point_id",
        "name",
        "lat",
        "lon",
        scope=_grid_cell_id("square_row", "square_column"),
    )


def _grid_index(degrees: str) -> str:
    return f"floor(({degrees}) / {lit(GRID_CELL_DEGREES)})"


def _grid_cell_id(row: str, column: str) -> str:
    return f"shiftleft({row}, 32) + {column}"


def _to_sites(listings: DataFrame, scope: str) -> DataFrame:
    return project(
        listings.filter(HAS_VALID_COORDINATES), "row_id", "lat", lon="lng", scope=scope
    )


def _round_distance(distance: str) -> str:
    return f"rint({distance} * 1e{DISTANCE_DECIMALS}) / 1e{DISTANCE_DECIMALS}"
