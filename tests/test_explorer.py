"""Tests for individual Database queries against a small, hand-written dataset."""

import pytest

from macroloom import Database
from macroloom.options import OptionError
from tests.tables import day, write_tables, listed, collect_sorted_rows, make_version


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory) -> Database:
    def make_tag(
        series_id: str, name: str, group_id: str = "gen", notes: str | None = None
    ) -> dict:
        return {
            "series_id": series_id,
            "tag_name": name,
            "group_id": group_id,
            "created": "",
            "popularity": 1,
            "notes": notes,
        }

    def make_record(
        record_id: int, record_type: str, parent_id: int | None = None, **fields
    ) -> dict:
        return {
            "record_id": record_id,
            "record_type": record_type,
            "parent_id": parent_id,
        } | fields

    def make_regional_value(row_id: int, region: str, year: int, value: int) -> dict:
        series_fields = {
            "series_group": "7",
            "region_type": "state",
            "season": "NSA",
            "units": "t",
            "series_id": f"R{region}",
        }
        return series_fields | {
            "row_id": row_id,
            "region_name": region,
            "obs_date": day(f"{year}-01-01"),
            "value": str(value),
        }

    return Database(
        spark,
        write_tables(
            tmp_path_factory.mktemp("explorer"),
            series_catalog=[
                listed(
                    "M2SL",
                    title="Timber Price Index",
                    popularity=5,
                    release_id=1,
                    units="Index",
                ),
                listed(
                    "RATE",
                    title="Timber Lending Rate",
                    popularity=9,
                    release_id=1,
                    last_updated="2024-01-01 08:00:00-06",
                ),
                listed(
                    "OLD", title="Wool", release_id=2, realtime_end=day("2019-12-31")
                ),
            ],
            series_tags=[
                make_tag("M2SL", "nsa", "seas"),
                make_tag("RATE", "nsa", "seas"),
                make_tag("RATE", "commercial paper", notes="Short Term"),
                make_tag("OLD", "retired"),
            ],
            series_categories=[
                {"series_id": series_id, "category_id": category_id}
                for series_id, category_id in [("M2SL", 1), ("RATE", 2), ("OLD", 3)]
            ],
            categories=[
                {
                    "category_id": n,
                    "name": f"C{n}",
                    "parent_id": parent_id,
                    "related_ids": [3],
                }
                for n, parent_id in [(0, 0), (1, 0), (2, 1), (3, 0)]
            ],
            releases=[
                {
                    "release_id": 1,
                    "name": "A",
                    "sources": [{"source_id": 8, "name": "Board"}],
                    "release_dates": [day("2020-02-10"), day("2030-01-01")],
                },
                {
                    "release_id": 2,
                    "name": "B",
                    "sources": [{"source_id": 9, "name": "Guild"}],
                },
            ],
            release_elements=[
                {
                    "element_id": element_id,
                    "release_id": 1,
                    "parent_id": parent_id,
                    "series_id": series_id,
                    "element_type": "x",
                    "name": "x",
                }
                for element_id, parent_id, series_id in [
                    (5, None, None),
                    (4, 5, None),
                    (3, 4, "RATE"),
                    (6, None, "M2SL"),
                ]
            ],
            observations=[
                make_version(1, "M2SL", "2020-01-01", 100, "2020-02-10"),
                make_version(2, "M2SL", "2020-01-01", 200, "2020-03-10"),
                make_version(3, "M2SL", "2020-02-01", 220, "2020-03-10"),
                make_version(4, "RATE", "2020-01-01", 3, "2020-02-10"),
                make_version(5, "RATE", "2020-02-01", 1, "2020-03-10"),
            ],
            region_shapes=[
                {"shape_id": shape_id, "region_type": "state", "name": name}
                for shape_id, name in enumerate("NSW")
            ],
            regional_values=[
                make_regional_value(1, "N", 2020, 10),
                make_regional_value(2, "N", 2021, 15),
                make_regional_value(3, "S", 2021, 4),
            ],
            archive_records=[
                make_record(
                    1,
                    "title",
                    name_info=[
                        {"author_id": 5, "name_part": "Board", "role": "creator"}
                    ],
                ),
                make_record(
                    2,
                    "item",
                    1,
                    seq=2,
                    subject={"theme": [{"subject_id": 4, "label": "Tolls"}]},
                ),
                make_record(
                    3, "item", 1, seq=1, name_info=[{"author_id": 5, "role": "editor"}]
                ),
                make_record(4, "toc", 2),
                make_record(5, "toc", 4),
                make_record(6, "toc", 2),
                make_record(7, "timeline"),
                make_record(8, "event", 7, origin_info={"date_issued": ["1932"]}),
                make_record(9, "event", 7, origin_info={"date_issued": ["1931-04"]}),
            ],
        ),
    )


def collect_column(page_df, column_name: str) -> list:
    return [row[column_name] for row in page_df.collect()]


def ids(selection, *page_args) -> list:
    return collect_column(selection.page(*page_args), selection.KEY[-1])


def test_category_tree_traversal(db):
    assert ids(db.categories(0).children()) == [1, 3]
    assert ids(db.categories(1, 3).related()) == [3]
    assert ids(db.categories(1).series()) == ["M2SL"]
    assert ids(db.categories(1).subtree().series(), "popularity", "desc") == [
        "RATE",
        "M2SL",
    ]
    assert ids(db.series("RATE").categories()) == [2]


def test_series_filters_and_search(db):
    assert ids(db.series().tagged("nsa", excluded=["commercial paper"])) == ["M2SL"]
    assert (
        ids(db.series().having("units", "Index"))
        == ids(db.series().matching("m*sl"))
        == ["M2SL"]
    )
    assert ids(db.series().during("2020-01-01")) == ["M2SL", "RATE"]
    assert ids(db.series().updated_between("13:00", "14:00")) == ["RATE"]
    assert ids(db.series().search("timber"), "search_rank") == ["RATE", "M2SL"]
    assert ids(db.series().search("TIMBER, price"), "search_rank") == ["M2SL", "RATE"]


def test_pagination_sorts_nulls_last_for_any_limit_and_offset(db):
    assert ids(db.series(), "popularity", "asc") == ["M2SL", "RATE", "OLD"]
    assert ids(db.series(), "popularity", "desc", 1, 1) == ["M2SL"]
    assert ids(db.series(), "popularity", "desc", 10**7, 1) == ["M2SL", "OLD"]


def test_tags(db):
    assert ids(db.tags(), "series_count", "desc") == [
        "nsa",
        "commercial paper",
        "retired",
    ]
    assert ids(db.tags().in_group("gen").search("PAPER term")) == ["commercial paper"]
    assert ids(db.tags("retired").series()) == ["OLD"]
    assert collect_column(db.categories(2).series().tags().page(), "series_count") == [
        1,
        1,
    ]
    assert ids(db.releases(1).series().related_tags("nsa")) == ["commercial paper"]


def test_releases_and_sources(db):
    assert ids(db.series("OLD").releases().sources()) == [9]
    assert ids(db.sources(8).releases()) == [1]
    assert collect_column(db.releases().dates().page(), "series_count") == [2]
    assert collect_column(
        db.releases(1).dates(include_without_data=True).page(), "series_count"
    ) == [2, 0]
    assert ids(db.releases(1).tables()) == [5, 4, 3, 6]
    assert collect_column(db.releases(1).tables(5, "2020-01-01").page(), "value") == [
        None,
        3.0,
    ]
    assert collect_column(
        db.releases(1).observations("M2SL,2020-02-01").page(limit=2), "value"
    ) == [220, 3]


def test_cursor_pagination_reads_entire_release(db):
    values, cursor = [], None
    for _ in range(2):
        remaining = db.releases(1).observations(cursor)
        values += collect_column(remaining.page(limit=3), "value")
        cursor = remaining.next_cursor(3)
    assert (values, cursor) == ([200, 220, 3, 1], None)


def test_current_observations(db):
    growth = db.observations("M2SL", units="pch", observation_start="2020-02-01")
    assert collect_column(growth.page(), "value") == [pytest.approx(10)]
    assert collect_column(
        db.series("RATE").observations(frequency="q", aggregation_method="sum").page(),
        "value",
    ) == [4]
    observations = db.observations(["M2SL", "RATE"])
    assert collect_sorted_rows(observations.wide("series_id", ["RATE", "M2SL"]))[0] == (
        day("2020-01-01"),
        3,
        200,
    )
    assert collect_sorted_rows(observations.spread_over("RATE"), "spread") == [
        (197,),
        (219,),
    ]
    assert collect_sorted_rows(observations.correlations()) == [
        ("M2SL", "RATE", 2, pytest.approx(-1))
    ]


def test_observation_vintages(db):
    assert collect_column(db.series("M2SL").vintage_dates().page(), "vintage_date") == [
        day("2020-02-10"),
        day("2020-03-10"),
    ]
    assert collect_column(db.first_releases("M2SL").page(), "value") == [100, 220]
    assert collect_column(db.as_of("M2SL", "2020-03-09").page(), "value") == [100]
    vintages_df = db.observations("M2SL", output_type=2).wide(
        "realtime_start", ["2020-02-10", "2020-03-10"]
    )
    assert [row[2:] for row in collect_sorted_rows(vintages_df)] == [
        (100, 200),
        (None, 220),
    ]


def test_tables_can_be_queried_in_sql(spark, db):
    db.landed.create_views()
    assert collect_sorted_rows(
        spark.sql("SELECT count(DISTINCT series_id) FROM observations")
    ) == [(2,)]


def test_maps(db):
    assert db.maps.shapes("state").count() == 3
    assert collect_sorted_rows(
        db.maps.group_of("RS"), "series_group", "member_count"
    ) == [("7", 2)]
    assert collect_sorted_rows(db.maps.of_series("RN"), "name", "value") == [
        ("N", 15),
        ("S", 4),
        ("W", None),
    ]
    assert db.maps.of_series("RN", start_date="2020-01-01").count() == 6
    growth_df = db.maps.of_group(
        "7", "state", "2021-01-01", "NSA", "t", "A", transformation="pc1"
    )
    assert collect_sorted_rows(growth_df, "name", "value") == [
        ("N", 50),
        ("S", None),
        ("W", None),
    ]


def test_archive(db):
    archive = db.archive
    assert ids(archive.records(1).items()) == [3, 2]
    assert collect_column(
        archive.records(1).items().page_no(2, limit=1), "record_id"
    ) == [2]
    assert collect_column(archive.records(2).contents().page(), "outline") == [
        "1",
        "1.1",
        "2",
    ]
    assert ids(archive.records(4).contents()) == [4, 5]
    assert ids(archive.records(record_type="timeline").events()) == [9, 8]
    assert collect_sorted_rows(archive.authors().rows) == [(5, "Board", 2)]
    assert ids(archive.authors(5).records("editor")) == [3]
    assert ids(archive.subjects(4, kind="theme").records()) == [2]


@pytest.mark.parametrize(
    "question",
    [
        lambda db: db.series().page("rank"),
        lambda db: db.series().page(offset=-1),
        lambda db: db.observations("X", units="PC1"),
        lambda db: db.observations("X", frequency="y"),
        lambda db: db.observations("X", output_type=5),
        lambda db: db.series().updated_between("25:00"),
        lambda db: db.maps.shapes("city"),
    ],
)
def test_invalid_options_raise_option_error(db, question):
    with pytest.raises(OptionError):
        question(db)
