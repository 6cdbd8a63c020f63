"""Tests for parsing pages into records and ingesting them as snapshots. The malformed pages and records are synthetic."""

import datetime
import json

import pytest

from plinth.errors import SettingsError
from plinth.operators import pages, records
from plinth.plans.ingest import run_ingestion
from plinth.plans.workspace import Workspace
from plinth.sources.schemas import LISTING_COLUMNS, LISTING_TYPES
from tests.pages import (
    MALFORMED_PAGES,
    advert,
    card,
    next_data_script,
    make_page,
    state_script,
)
from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    listing,
    collect_rows,
    write_inputs,
)

# Pairs of (raw record, expected listing column values).
RECORD_CASES = [
    ({"id": 77, "encId": "e"}, {"property_id": "77"}),
    ({"id": 1e21, "caSqFt": 2.5e20}, {"property_id": "1" + "0" * 21, "area": 2.5e20}),
    (
        {"id": -1.5e-20, "caSqFt": 1e21},
        {"property_id": "-0." + "0" * 19 + "15", "area": 1e21},
    ),
    ({"encId": " e "}, {"property_id": " e "}),
    (
        {"id": None, "encId": "e", "priceD": "₹ 1.25 Cr", "la": 200},
        {"property_id": "kota_1.25_200_x"},
    ),
    (
        {
            "id": "",
            "priceD": None,
            "caSqFt": "1234567",
            "lmtDName": "Sec 45, É-West End",
        },
        {"property_id": "kota__123456_Sec45WestE"},
    ),
    ({"ID": "upper", "nested": {"id": "deep"}}, {"property_id": "kota_0_0_x"}),
    (
        {"ty": 10000, "propTypeD": "Villa"},
        {"property_type": "plot", "bhk": 0, "floor": "Ground", "total_floors": 1},
    ),
    ({"ty": "99", "propTypeD": "Penthouse"}, {"property_type": "house"}),
    (
        {"title": "3 BHK Builder Floor on a corner plot"},
        {"property_type": "independent_floor"},
    ),
    ({"priceD": "", "price": 734187000}, {"price": 73.419}),
    ({"priceD": "0", "price": 5000000}, {"price": 0.0}),
    ({"priceD": 0, "price": "85 L"}, {"price": 0.85}),
    ({"priceD": True, "price": 5000000}, {"price": None}),
    ({"price": -5000000}, {"price": None}),
    ({"price": 1.25e7}, {"price": 1.25}),
    ({"ty": "10000", "caSqFt": 100}, {"area": 900.0}),
    ({"ty": "10000", "la": "2 kanal"}, {"area": 10890.0}),
    ({"caSqFt": False, "ca": [], "carpetArea": "100 sqm"}, {"area": 1076.4}),
    ({"caSqFt": -900, "ca": 900}, {"area": None}),
    (
        {"floorNum": 5, "totalFloor": "12"},
        {"floor": "5 out of 12", "floor_pos": 5, "total_floors": 12},
    ),
    (
        {"floorNum": None, "floor": "7", "totalFloor": 9},
        {"floor": "0", "floor_pos": 0, "total_floors": 2},
    ),
    ({"floor": "4", "totalFloors": "many"}, {"floor": "4", "total_floors": 6}),
    (
        {"bedroomD": "> 10", "balconiesD": 2.9},
        {"bhk": 10, "bathroom": 10, "balcony": 2},
    ),
    ({"bedrooms": 14, "balcony": " -1 "}, {"bhk": 10, "bathroom": 14, "balcony": -1}),
    ({"bedroomD": None, "bedrooms": 4, "bathD": 10**12}, {"bhk": 2, "bathroom": 2}),
    (
        {
            "psmAmenDesc": [
                "1|Sports| Gym |",
                "2|Lift||",
                "3||",
                4,
                None,
                "1|Sports|Gym",
            ]
        },
        {"amenities": "Gym,Lift,Gym"},
    ),
    (
        {"amenities": " as it is ", "nearby": {"a": "1|Mall"}},
        {"amenities": " as it is ", "nearbylocations": ""},
    ),
    (
        {"landmarkDetails": ["9|ALLEN Campus", "bare"]},
        {"nearbylocations": "ALLEN Campus", "is_near_coaching": 1},
    ),
    ({"ltcoordGeo": " 25.1 ,7.58e1,3"}, {"lat": 25.1, "lng": 75.8}),
    ({"ltcoordGeo": "25.1,east"}, {"lat": 25.1, "lng": 0.0}),
    ({"ltcoordGeo": "NaN,75.8"}, {"lat": 0.0, "lng": 0.0}),
    (
        {"acD": None, "possessionStatus": "Ready", "furnishing": "SEMI"},
        {"age": None, "furnish": "semi"},
    ),
    (
        {"parking": "2.7", "rating": "0", "isReraApproved": "N"},
        {"parking": 2, "rating": 4.0, "rera_approved": 1},
    ),
    (
        {"parking": "1 Open", "projectRating": 3.5, "reraApproved": 0},
        {"parking": 0, "rating": 3.5, "rera_approved": 0},
    ),
    (
        {},
        {
            "locality": "Unknown",
            "facing": "",
            "source": "portal",
            "scraped_at": "2025-03-24T12:00:00.000000",
        },
    ),
]


def parse_records(spark, bodies):
    rows = ((i, "kota", NOON, 1, i, body) for i, body in enumerate(bodies))
    return records.parse_bodies(create_df(spark, "portal_records", rows))


@pytest.fixture(scope="module")
def typed(spark):
    return records.to_listings(
        parse_records(
            spark, [json.dumps(record) for record, _ in RECORD_CASES]
        ).repartition(2)
    )


@pytest.fixture(scope="module")
def typed_rows(typed):
    return {row["record_id"]: row for row in typed.toArrow().to_pylist()}


@pytest.mark.parametrize("place", range(len(RECORD_CASES)))
def test_record_maps_to_expected_listing(typed_rows, place):
    _, expected = RECORD_CASES[place]
    assert {name: typed_rows[place][name] for name in expected} == expected


def test_listings_match_declared_schema(typed):
    assert {
        name: dtype for name, dtype in typed.dtypes if name in LISTING_COLUMNS
    } == LISTING_TYPES


def test_only_well_formed_json_objects_are_parsed_as_records(spark):
    bodies = [
        ' {"id": 1} ',
        None,
        "",
        "null",
        "[{}]",
        '"text"',
        '{"id": 1',
        '{"id": 1}}',
        '{"id": 1} {}',
        "{'id': 1}",
    ]
    bodies += [
        '{"id":"a"},"x":2',
        '{"id":"b"}}]garbage',
        '{"id":"c"}},{"k":1',
        '{"id": 1}]',
        '{"id": 1},{}',
        '{},"',
    ]
    assert collect_rows(
        parse_records(spark, bodies).select("record_id"), "record_id"
    ) == [0]


def test_records_are_extracted_from_first_non_empty_source(spark):
    page_rows = [
        make_page(
            1,
            next_data_script(data=[advert("late")])
            + state_script([7, advert("a; </b>")]),
        ),
        make_page(
            2,
            state_script([])
            + next_data_script(searchResults=[advert("b")], data=[advert("late")]),
        ),
        make_page(
            3,
            state_script([advert("cut")]).replace("}]}", "")
            + next_data_script(data=[advert("c")]),
        ),
        make_page(4, None),
        make_page(5, "<html>502 Bad Gateway</html>"),
    ]
    listings_df = pages.embedded_listings(
        create_df(spark, "result_pages", page_rows * 2 + MALFORMED_PAGES[:2])
    )
    assert collect_rows(listings_df, "page_id", "pos", "origin", "listing_id") == [
        (1, 1, "state", "a; </b>"),
        (2, 0, "search", "b"),
        (3, 0, "data", "c"),
    ]


def test_duplicate_json_key_does_not_drop_records(spark):
    html = state_script([advert("a"), advert("b", note="x")]).replace(
        '"note": "x"', '"note": "x", "note": "y"'
    )
    assert (
        pages.embedded_records(
            create_df(spark, "result_pages", [make_page(1, html)])
        ).count()
        == 2
    )


def test_cards_are_parsed_only_for_pages_without_embedded_records(spark):
    banner = '<div class="srp__card"><img src="ad.png"><p>Sell faster</p></div>'
    villa = card(
        "\n 3 bhk <b>Villa</b> in SECTOR-45A",
        "&#8377; 2&nbsp;Cr ",
        society="Oak &amp; <div>Elm</div> Court",
    )
    land = card("Land near the ring road", "90 Lac", super_area="200 sqyd")
    page_rows = [
        make_page(1, banner + villa + land),
        make_page(2, state_script([advert("a")]) + villa),
    ]
    cards_df = pages.listing_cards(create_df(spark, "result_pages", page_rows * 2))
    columns = "pos page_id title price_text society super_area bedrooms type_code locality".split()
    assert collect_rows(cards_df.select(columns)) == [
        (
            1,
            1,
            "3 bhk Villa in SECTOR-45A",
            "₹ 2\u00a0Cr",
            "Oak & Elm Court",
            None,
            3,
            "10001",
            "Sector 45A",
        ),
        (
            2,
            1,
            "Land near the ring road",
            "90 Lac",
            None,
            "200 sqyd",
            None,
            "10000",
            None,
        ),
    ]


def test_malformed_html_does_not_drop_cards(spark):
    bad_fragments = [
        "<![foo[ x ]]>",
        "<![ x]>",
        "<![CDATA[ x >",
        f"&#{'9' * 5000};",
        f'<a title="&#{"0" * 5000}65;"></a>',
    ]
    page_rows = [
        make_page(n, card("A", "1 Cr") + fragment + card("&#000000000066;", "2 Cr"))
        for n, fragment in enumerate(bad_fragments)
    ]
    cards_df = pages.listing_cards(create_df(spark, "result_pages", page_rows))
    assert sorted(collect_rows(cards_df, "page_id", "title")) == [
        (n, title) for n in range(len(bad_fragments)) for title in "AB"
    ]


@pytest.fixture(scope="module")
def workspace(spark, data, tmp_path_factory):
    root = tmp_path_factory.mktemp("ingestion")
    page_rows = [
        make_page(
            1,
            state_script(
                [
                    advert("twice", "3 Cr"),
                    advert("unpriced", "2 Cr"),
                    advert("tomorrow"),
                ]
            ),
            hours=13,
        ),
        make_page(
            2,
            state_script(
                [
                    advert("twice", "2 Cr"),
                    advert("unpriced", "Call"),
                    advert("old"),
                    advert("abroad"),
                ]
            ),
        ),
        make_page(
            3, card("2 BHK Flat in Sector 9", "80 Lac", carpet_area="900 sqft"), hours=1
        ),
        make_page(4, state_script([advert("unsupported")]), city="atlantis"),
    ]
    existing_listings = [
        listing(1, folder_city="pune", property_id="old"),
        listing(2, folder_city="kota", property_id="abroad"),
    ]
    input_dir = write_inputs(
        root / "in",
        data,
        result_pages=page_rows + page_rows[:2],
        raw_listings=existing_listings,
    )
    return Workspace(spark, input_dir, root / "out")


def test_ingestion_keeps_first_record_per_new_listing_and_is_idempotent(workspace):
    first_run = run_ingestion(workspace, ["pune", "kota"])
    today = NOON.date()
    tomorrow = NOON.date() + datetime.timedelta(1)
    assert collect_rows(
        first_run.listings.select("property_id", "price", "snapshot_date", "row_id")
    ) == [
        ("abroad", 1.5, today, 3),
        ("pune_80_0_Sector9", 0.8, today, 4),
        ("tomorrow", 1.5, tomorrow, 6),
        ("twice", 2.0, today, 5),
    ]
    assert (first_run.n_rows, first_run.empty_cities) == (4, ["kota"])
    summary_df = workspace.reports.read("ingest_summary")
    assert collect_rows(summary_df, "city", "status") == [
        ("ALL", "failed"),
        ("kota", "failed"),
        ("pune", "success"),
    ]

    before = first_run.listings.toArrow()
    assert_same_rows(run_ingestion(workspace, ["pune"]).listings, before)
    assert workspace.snapshots.read().count() == 6

    # With the previous day's pages skipped, its stored listings still suppress duplicates, but its invalid record does not.
    incremental_run = run_ingestion(workspace, ["pune"], since=tomorrow)
    assert collect_rows(incremental_run.listings, "property_id") == [
        "tomorrow",
        "unpriced",
    ]
    assert workspace.snapshots.read().count() == 7


def test_ingestion_rejects_unknown_cities(workspace):
    with pytest.raises(SettingsError, match="atlantis"):
        run_ingestion(workspace, ["pune", "atlantis"])
