"""License detection using templates with optional and replaceable regions."""

from macroloom.llm.licenses.scan import license_matches, scan_licenses
from macroloom.llm.licenses.templates import TEMPLATES, Template

__all__ = ["TEMPLATES", "Template", "license_matches", "scan_licenses"]
