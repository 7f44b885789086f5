"""Detect consecutively repeated text (tandem repeats), such as loops in generated text."""

from macroloom.llm.periodic_runs.detection import (
    MIN_LENGTH,
    find_periodic_runs,
    periodic_runs,
)

__all__ = ["MIN_LENGTH", "find_periodic_runs", "periodic_runs"]
