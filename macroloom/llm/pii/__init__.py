"""Detect and redact personal data (PII) using built-in expressions and boosted trees.

Email addresses, IP addresses, card numbers and international phone numbers that pass rule-based
validation are always treated as PII. For all other kinds, permissive patterns generate overlapping
candidates, boosted trees score each by its format and context, and a threshold calibrated per kind
selects among them.
"""

from macroloom.llm.pii.accuracy import accuracy_by_kind
from macroloom.llm.pii.candidates import CERTAIN_KINDS, KINDS
from macroloom.llm.pii.detector import (
    Detector,
    corpus_detector,
    default_detector,
    train_detector,
)
from macroloom.llm.pii.redaction import find_personal_data, redact_personal_data

__all__ = [
    "CERTAIN_KINDS",
    "KINDS",
    "Detector",
    "accuracy_by_kind",
    "corpus_detector",
    "default_detector",
    "find_personal_data",
    "redact_personal_data",
    "train_detector",
]
