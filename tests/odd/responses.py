"""Synthetic API responses of every kind for tests, both valid and deliberately corrupted."""

import json
from datetime import timedelta
from random import Random

from tests.odd.records import INSTANTS, REGIONS, SERIES, TAGS, TITLES, VALUES
from tests.tables import NOON, make_response

LINKS = [None, "", "https://one.example/"]


def _random_date(
    rng: Random, valid_dates=("2024-01-01", "2024-1-1", "2024-02-01", "2025-03-01")
) -> str:
    return rng.choice(
        ["2024-02-30", "2024-01-01 ", "24-1-1", "2024"]
        if rng.random() < 0.03
        else valid_dates
    )


def _random_list(rng: Random, make_item, max_size: int = 4) -> list:
    return [make_item() for _ in range(rng.randint(1, max_size))]


def _random_period(rng: Random) -> dict:
    dates = (
        "2024-02-05",
        "2024-03-10",
        "2025-01-02",
        "2025-1-3",
        "2025-02-01",
        "2025-09-01",
    )
    return {
        "realtime_start": _random_date(rng, dates),
        "realtime_end": _random_date(rng, dates),
    }


def _random_series(rng: Random) -> dict:
    return {
        "id": rng.choice([None, "", "NEW", *SERIES[:6]]),
        "series_id": rng.choice(SERIES[:4]),
        "title": rng.choice(TITLES),
        "frequency": "Monthly",
        "frequency_short": rng.choice(["M", "q"]),
        "units": "Percent",
        "units_short": "Pct.",
        "seasonal_adjustment": "",
        "last_updated": rng.choice(INSTANTS),
        "observation_end": _random_date(rng),
        "popularity": rng.randint(0, 100),
        "notes": 'Line one\nline "two" \\ [1]',
        **_random_period(rng),
    }


def _random_release(rng: Random) -> dict:
    return {
        rng.choice(["id", "release_id", "release_id"]): rng.randint(0, 20),
        "name": rng.choice(TITLES),
        "press_release": rng.random() < 0.5,
        "link": rng.choice(LINKS),
        "url": rng.choice(LINKS),
        "sources": _random_list(
            rng, lambda: {"name": rng.choice([None, "Office", "Board"]), "url": None}
        ),
        **_random_period(rng),
    }


def _random_element(rng: Random, depth: int = 0) -> dict:
    children = [
        _random_element(rng, depth + 1) for _ in range(rng.randint(0, 3 - depth))
    ]
    ids = {
        "element_id": rng.choice([1, 2, 2**40]),
        "release_id": 1,
        "parent_id": rng.randint(0, 3),
    }
    return ids | {
        "type": "header",
        "name": "A [b]",
        "line": "01",
        "level": "0",
        "children": children,
    }


def _random_series_group(rng: Random) -> dict:
    fields = dict.fromkeys(
        ("title", "region_type", "season", "units", "frequency"), "x"
    )
    return fields | {
        "series_group": "007",
        "min_date": _random_date(rng),
        "max_date": "soon",
    }


def _random_feature(rng: Random) -> dict:
    ring = [[0, -1], [1.5, 2], [0, -1]]
    geometries = [
        {"type": "Polygon", "coordinates": [ring, ring]},
        {"type": "MultiPolygon", "coordinates": [[ring], [ring, []]]},
        {"type": "Polygon", "coordinates": []},
    ]
    properties = {"name": rng.choice(REGIONS), "seat": None, "rank": 2}
    return {
        "type": "Feature",
        "id": "S.01",
        "properties": properties,
        "geometry": rng.choice(geometries),
    }


def _random_regional_data(rng: Random) -> dict:
    def random_entry() -> dict:
        value = rng.choice([*VALUES, 3, 2.5, 1e21, True])
        return {
            "region": rng.choice(REGIONS),
            "code": "007",
            "value": value,
            "series_id": "R1",
        }

    data = {
        _random_date(rng): _random_list(rng, random_entry, 9)
        for _ in range(rng.randint(1, 3))
    }
    return {
        "region": rng.choice(["state", "county", "State", ""]),
        "units": "t",
        "data": data,
    }


def _random_body(rng: Random, kind: str) -> dict:
    def random_observation() -> dict:
        return {
            "date": _random_date(rng),
            "value": rng.choice(VALUES[:3] * 6 + VALUES),
            **_random_period(rng),
        }

    def random_int() -> int:
        return rng.choice([0, 1, 2, 2**40])

    def random_mixed_type_id():
        return rng.choice(["1", 1.5]) if rng.random() < 0.05 else random_int()

    item_factories = {
        "observations": random_observation,
        "vintage_dates": lambda: _random_date(rng),
        "releases": lambda: _random_release(rng),
        "categories": lambda: {
            "id": random_mixed_type_id(),
            "name": rng.choice(TAGS),
            "parent_id": random_int(),
        },
        "sources": lambda: _random_release(rng) | {"notes": ""},
        "release_dates": lambda: {
            "release_id": random_mixed_type_id(),
            "release_name": rng.choice([None, "A", "B"]),
            "date": _random_date(rng),
        },
        "tags": lambda: {
            "name": rng.choice(TAGS),
            "group_id": "gen",
            "notes": rng.choice([None, ""]),
            "created": rng.choice(INSTANTS),
            "popularity": 0,
            "series_count": random_int(),
        },
    }
    if kind in item_factories:
        return {"count": 99, kind: _random_list(rng, item_factories[kind])}
    if kind == "bulk":
        return {
            "has_more": rng.random() < 0.85,
            "next_cursor": rng.choice(["", *"abcde"]),
            "release": _random_release(rng),
            "series": _random_list(
                rng,
                lambda: _random_series(rng)
                | {"observations": _random_list(rng, random_observation)},
                2,
            ),
        }
    if kind == "series":
        return {
            key: _random_list(rng, lambda: _random_series(rng))
            for key in rng.choices(["seriess", "series"], k=2)
        }
    if kind == "elements":
        return {
            "elements": {
                key: _random_element(rng) for key in rng.sample(["9", "10", "1"], 2)
            }
        }
    if kind == "series_group":
        return {
            "series_group": rng.choice(
                [
                    _random_series_group(rng),
                    _random_list(rng, lambda: _random_series_group(rng)),
                ]
            )
        }
    if kind == "shapes":
        return {"features": _random_list(rng, lambda: _random_feature(rng))}
    return {"meta": _random_regional_data(rng)}


def _corrupt_json(rng: Random, node) -> None:
    """Delete, set to null or empty one random nested element of a JSON value, in place."""
    key = rng.choice(list(node) if isinstance(node, dict) else range(len(node)))
    child = node[key]
    if isinstance(child, dict | list) and child and rng.random() < 0.8:
        _corrupt_json(rng, child)
    elif isinstance(child, dict | list) and rng.random() < 0.5:
        child.clear()
    elif rng.random() < 0.5:
        node[key] = None
    else:
        del node[key]


def _random_payload(rng: Random, kind: str) -> str | None:
    body = _random_body(rng, kind)
    if rng.random() < 0.4:
        _corrupt_json(rng, body)
    text = json.dumps(
        body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    edge_cases = [
        None,
        "",
        "null",
        "{}",
        "<html>",
        text[:-1],
        text[: len(text) // 2],
        f"{text} x",
        f"{text}}}",
        text * 2,
        f"{text},{text}",
        f"[{text}]",
        f"\n {text}\n",
        text.replace('"', "'"),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.15 else text


def api_responses(rng: Random) -> list[dict]:
    kinds = (
        "observations observations observations bulk bulk bulk bulk series series categories tags "
        "releases sources release_dates vintage_dates elements series_group shapes "
        "regional regional"
    ).split()
    return [
        make_response(
            response_id,
            kind,
            _random_payload(rng, kind),
            fetched_at=NOON + timedelta(hours=rng.randint(0, 99)),
            endpoint=rng.choice(["/series", "/series/updates", "/series/updates"]),
            http_status=rng.choice([None, 500, *[200] * 25]),
            series_id=rng.choice([None, "NEW", *SERIES[:5] * 2]),
            shape=rng.choice([None, "state", "a/b"]),
            run_id=rng.choice([None, *range(8)]),
            page_cursor=rng.choice([None, None, "", *"abcde"]),
        )
        for response_id, kind in enumerate(rng.choices(kinds, k=900))
    ]
