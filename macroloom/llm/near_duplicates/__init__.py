"""Near-duplicate detection using SimHash fingerprints and BK-trees."""

from macroloom.llm.near_duplicates.fingerprints import SHINGLE_WORDS, simhash
from macroloom.llm.near_duplicates.groups import (
    MAX_DISTANCE,
    drop_near_duplicates,
    near_duplicate_groups,
)

__all__ = [
    "MAX_DISTANCE",
    "SHINGLE_WORDS",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "simhash",
]
