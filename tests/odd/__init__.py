"""A small synthetic test dataset covering edge cases and malformed data."""

import random
from pathlib import Path

from tests.odd import calls, records, responses
from tests.tables import write_tables


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all tables, adding duplicates and shuffling rows in those that allow duplicates."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    return write_tables(
        data_dir,
        series_catalog=records.series_catalog(rng),
        categories=records.categories(rng),
        releases=records.releases(rng),
        region_shapes=records.generate_region_shapes(),
        observations=add_duplicates(records.observations(rng)),
        series_tags=add_duplicates(records.series_tags(rng)),
        series_categories=add_duplicates(records.generate_series_categories(rng)),
        release_elements=add_duplicates(records.release_elements(rng)),
        regional_values=add_duplicates(records.regional_values(rng)),
        archive_records=add_duplicates(records.generate_archive_records(rng)),
        api_responses=add_duplicates(responses.api_responses(rng)),
        request_log=add_duplicates(calls.generate_call_log(rng, calls.CALL_SPECS))
        + calls.generate_later_searches(),
        listing_log=add_duplicates(
            calls.generate_call_log(rng, calls.LISTING_CALL_SPECS)
        ),
    )
