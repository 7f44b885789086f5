"""Parsers for raw API responses.

Each response kind is processed in two steps. ``parse_*`` returns one row per response with its
typed ``entries`` and a rejection ``reason``, if any. A response is accepted or rejected as a
whole. ``*_rows`` then flattens the accepted responses into table rows.
"""
