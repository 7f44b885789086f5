"""Edge-case row generators for the typed tables."""

import itertools
import json
from datetime import date, timedelta
from random import Random

from macroloom.functions.periods import OPEN_END
from tests.tables import NOON, day

FREQUENCIES = {
    "CLEAN1": "M",
    "CLEAN2": "m",
    "M1": "M",
    "m1": "m",
    "É1": "M",
    "D1": "D",
    "D2": "d",
    "W1": "W",
    "BW1": "bw",
    "Q1": "Q",
    "SA1": "SA",
    "A1": "A",
    "X_1": None,
    "X%1": "weekly",
    "X\\1": "M",
}
SERIES = [*FREQUENCIES, "UNLISTED"]
VALUES = [
    "1",
    "2.5",
    "2.50",
    "+3.10",
    " 4 ",
    "1.2E+01",
    "-2",
    "0",
    "-0.0",
    ".5",
    "7.",
    "8.25",
    "9",
    "11",
    ".",
    "NA",
    "NaN",
    "",
    None,
    "1,234.5",
    "12.5p",
    "1d",
    "1e999",
    "Infinity",
    "5\n",
    "0x10",
]
INSTANTS = [
    "2024-03-05 08:30:00-06",
    "2024-03-05T14:30:00Z",
    "2024-03-10T02:30:00Z",
    "2023-12-31 20:30:59+00",
    "2024-07-01 23:00:00-05",
    "2024-07-01T13:00:00Z",
    "2024-02-30T10:00:00Z",
    "2024-03-05",
    "",
]
TAGS = [
    "monthly",
    "nsa",
    "retired",
    "prices",
    "provisional",
    "Monthly",
    " nsa",
    "trade term",
    "café",
    "",
]
TITLES = [
    "Timber Price Index",
    "TIMBER price",
    "Café freight: 2 ways",
    "cafe index",
    "Price, price!",
    "???",
    "Freight  Rates",
]
REGIONS = ["North", "South", "East", "West", "Isle", "Blank", "north", "Nowhere "]
DAYS = [
    None,
    *map(day, ("2019-05-01", "2021-01-01", "2022-12-31", "2023-01-01", "9999-12-31")),
]
VINTAGES = [
    *map(
        day,
        (
            "2020-04-15",
            "2023-01-01",
            "2023-07-01",
            "2024-11-01",
            "2024-11-15",
            "2024-12-31",
        ),
    )
]


def random_nullable_list(rng: Random, make_item, max_size: int = 3) -> list | None:
    """Return a random list that may be null, be empty or contain nulls."""
    if rng.random() < 0.15:
        return None
    return [
        None if rng.random() < 0.1 else make_item()
        for _ in range(rng.randint(0, max_size))
    ]


def _observation_dates(series_id: str) -> list[date]:
    frequency = (FREQUENCIES.get(series_id) or "m").lower()
    if step_days := {"d": 1, "w": 7, "bw": 14}.get(frequency):
        return [
            date(2024, 12, 20) - timedelta(step_days * n)
            for n in range(420 // step_days + 10)
        ]
    step_months = {"q": 3, "sa": 6, "a": 12}.get(frequency, 1)
    period_starts = [
        date(2019 + n // 12, n % 12 + 1, 1) for n in range(0, 72, step_months)
    ]
    return period_starts + [date(2023, 2, 28), date(2024, 2, 28), date(2024, 2, 29)]


def observations(rng: Random) -> list[dict]:
    """Generate versions that may be late, duplicated, withdrawn, overlapping or end before start."""
    rows = []
    for series_id in SERIES:
        anomaly_rate = 0.02 if series_id.startswith("CLEAN") else 0.3
        for obs_date in _observation_dates(series_id):
            if rng.random() < anomaly_rate / 4:
                continue
            delay_days = rng.randint(0, 400) if rng.random() < anomaly_rate / 2 else 0
            gap_days = [35 + delay_days] + [
                rng.choice([1, 2, 30, 200]) for _ in range(rng.choice([0, 1, 2, 6]))
            ]
            starts = [obs_date + timedelta(n) for n in itertools.accumulate(gap_days)]
            if rng.random() < anomaly_rate / 3:
                starts = sorted({*starts, rng.choice(VINTAGES)})
            for start, end in zip(
                starts, [s - timedelta(1) for s in starts[1:]] + [OPEN_END]
            ):
                for _ in range(rng.choice([1, 1, 1, 3])):
                    anomalous_end = rng.choice(
                        [OPEN_END, start, start - timedelta(1), start + timedelta(45)]
                    )
                    value = (
                        rng.choice(VALUES)
                        if rng.random() < anomaly_rate
                        else f"{rng.gauss(50, 5):.2f}"
                    )
                    rows.append(
                        {
                            "series_id": series_id,
                            "obs_date": obs_date,
                            "value": value,
                            "realtime_start": start,
                            "realtime_end": (
                                anomalous_end if rng.random() < anomaly_rate else end
                            ),
                            "fetched_at": NOON,
                        }
                    )
    rng.shuffle(rows)
    return [row | {"row_id": index - 100} for index, row in enumerate(rows)]


def series_catalog(rng: Random) -> list[dict]:
    return [
        {
            "series_id": series_id,
            "title": rng.choice(TITLES),
            "frequency": rng.choice(["Monthly", "Monthly", "monthly"]),
            "frequency_short": FREQUENCIES.get(series_id),
            "units": rng.choice(["Percent", "Percent", "Tonnes"]),
            "seasonal_adjustment": rng.choice(
                ["Not Seasonally Adjusted", "Seasonally Adjusted"]
            ),
            "last_updated": rng.choice(INSTANTS),
            "popularity": rng.choice([None, 0, 5, 5, 100]),
            "group_popularity": rng.choice([None, 1, 2]),
            "release_id": rng.choice([None, 0, 1, 1, 1, 2, 99]),
            **{
                column: rng.choice(DAYS)
                for column in (
                    "observation_start",
                    "observation_end",
                    "realtime_start",
                    "realtime_end",
                )
            },
        }
        for series_id in [*FREQUENCIES, *(f"IDLE{n}" for n in range(25))]
    ]


def _random_series_id(rng: Random) -> str:
    return rng.choice([*SERIES, *(f"IDLE{n}" for n in range(20))])


def series_tags(rng: Random) -> list[dict]:
    return [
        {
            "series_id": _random_series_id(rng),
            "tag_name": rng.choice(
                [*TAGS, "monthly", "nsa", "nsa", f"rare{rng.randint(0, 30)}"]
            ),
            "group_id": rng.choice(["gen", "gen", "geo", "Gen"]),
            "created": rng.choice(INSTANTS),
            "popularity": rng.randint(0, 100),
            "notes": rng.choice([None, "", "TRADE", "Terms of trade.", "long-term"]),
        }
        for _ in range(220)
    ]


def generate_series_categories(rng: Random) -> list[dict]:
    return [
        {"series_id": _random_series_id(rng), "category_id": rng.randint(0, 24) // 2}
        for _ in range(120)
    ]


def categories(rng: Random) -> list[dict]:
    """Generate a hierarchy: two roots, a deep chain, an orphaned branch and a cycle with a leaf."""
    parents = {
        0: 0,
        1: 0,
        2: 0,
        3: None,
        4: 999,
        5: 4,
        6: 8,
        7: 6,
        8: 7,
        9: 8,
        10: 1,
        20: 10,
    }
    parents |= {n: n - 1 for n in range(21, 40)}
    return [
        {
            "category_id": category_id,
            "name": rng.choice(["Trade", "Trade ", ""]),
            "parent_id": parent_id,
            "related_ids": random_nullable_list(rng, lambda: rng.randint(0, 12), 5),
        }
        for category_id, parent_id in parents.items()
    ]


def releases(rng: Random) -> list[dict]:
    def random_source() -> dict:
        return {
            "source_id": rng.choice([None, 0, 1, 2, 3]),
            "name": rng.choice([None, "Office", "office", "Åland Board"]),
            "link": rng.choice([None, "https://one.example/", "https://two.example/"]),
            "realtime_start": rng.choice(DAYS),
            "realtime_end": rng.choice(DAYS),
        }

    return [
        {
            "release_id": release_id,
            "name": f"Bulletin {release_id % 5}",
            "realtime_start": rng.choice(DAYS),
            "realtime_end": rng.choice(DAYS),
            "sources": random_nullable_list(rng, random_source, 5),
            "release_dates": random_nullable_list(rng, lambda: rng.choice(VINTAGES), 9),
        }
        for release_id in range(9)
    ]


def release_elements(rng: Random) -> list[dict]:
    """Generate elements whose random parents form roots, orphans, cross-release links and cycles."""
    return [
        {
            "element_id": element_id,
            "release_id": rng.choice([1, 1, 1, 1, 2]),
            "series_id": rng.choice([None, "IDLE1", *SERIES]),
            "parent_id": {1: 2, 2: 1, 3: 3}.get(
                element_id, rng.choice([None, 0, *range(1, 14)])
            ),
            "element_type": "series",
            "name": f"Line {element_id}",
        }
        for element_id in range(1, 70)
    ]


def generate_region_shapes() -> list[dict]:
    def make_ring(x: int, y: int) -> list:
        return [[x, y], [x + 1, y], [x + 1.0, y + 1], [x, y + 1], [x, y]]

    def make_square(x: int, y: int) -> str:
        return json.dumps({"type": "Polygon", "coordinates": [make_ring(x, y)]})

    multipolygon = json.dumps(
        {"type": "MultiPolygon", "coordinates": [[make_ring(3, 1)], [make_ring(0, 1)]]}
    )
    geometries = [
        ("North", make_square(0, 0)),
        ("South", make_square(1, 0)),
        ("East", make_square(2, 0)),
        ("West", multipolygon),
        ("East", make_square(4, 2)),
        ("Isle", make_square(9, 9)),
        (None, make_square(1, 1)),
        ("Blank", None),
        ("Blank", '{"type":"Polygon","coordinates":[[[0,0],'),
    ]
    shapes = itertools.product(["state", "county"], geometries)
    return [
        {
            "shape_id": shape_id,
            "region_type": region_type,
            "name": name,
            "geometry_json": geometry,
        }
        for shape_id, (region_type, (name, geometry)) in enumerate(shapes)
    ]


def regional_values(rng: Random) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "series_group": rng.choice(["1", "2"]),
            "region_type": rng.choice(["state", "state", "county", "msa"]),
            "title": rng.choice([None, "Output", "Output, revised"]),
            "season": rng.choice(["NSA", "NSA", "SA", None]),
            "units": rng.choice(["Tonnes", "Tonnes", "Tonnes", None]),
            "obs_date": date(
                rng.choice([2020, 2022, 2023, 2024]), rng.choice([1, 2, 7]), 1
            ),
            "region_name": rng.choice(REGIONS),
            "value": rng.choice(VALUES[:18]),
            "series_id": rng.choice([None, "M1", "R1", "R2", "R3", "R4"]),
        }
        for row_id in range(700)
    ]


def generate_archive_records(rng: Random) -> list[dict]:
    def random_subjects() -> list | None:
        labels = [None, "Mint", "mint", "Tolls"]
        return random_nullable_list(
            rng,
            lambda: {
                "subject_id": rng.choice([None, 1, 1, 2]),
                "label": rng.choice(labels),
            },
        )

    def random_name_info() -> dict:
        return {
            "author_id": rng.choice([None, 1, 1, 2, 3]),
            "name_part": rng.choice([None, "Board", "board", "Bøard"]),
            "role": rng.choice(
                [None, "creator", "creator", "editor", "Creator", "author"]
            ),
        }

    issue_dates = [
        "1931",
        "1931-04",
        "1931-4",
        "1931-13",
        "1931-4-2",
        "1931-02-30",
        "undated",
        " 1931",
    ]
    record_types = ["title", "item", "timeline", "toc", "toc", "toc", "event", "item"]
    return [
        {
            "record_id": record_id,
            "record_type": record_types[record_id % len(record_types)],
            "parent_id": {11: 12, 12: 11}.get(
                record_id, rng.choice([None, 999, 0, 0, 2, 2, *range(14)])
            ),
            "seq": rng.choice([None, 1, 2, 2, 10]),
            "title_info": random_nullable_list(
                rng, lambda: {"title": rng.choice([None, *TITLES])}
            ),
            "name_info": random_nullable_list(rng, random_name_info),
            "subject": rng.choice(
                [
                    None,
                    {
                        kind: random_subjects()
                        for kind in ("topic", "theme", "geographic")
                    },
                ]
            ),
            "origin_info": rng.choice(
                [
                    None,
                    *[
                        {
                            "date_issued": random_nullable_list(
                                rng, lambda: rng.choice(issue_dates)
                            )
                        }
                    ]
                    * 5,
                ]
            ),
            "languages": random_nullable_list(rng, lambda: "eng"),
            "genres": random_nullable_list(rng, lambda: "letter"),
        }
        for record_id in range(400)
    ]
