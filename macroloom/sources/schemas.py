"""Explicit schemas for the landed tables, so that no job runs or depends on schema inference."""

_SOURCE_STRUCT = """struct<source_id bigint, name string, realtime_start date, realtime_end date,
    link string, notes string>"""
_SUBJECTS_ARRAY = "array<struct<subject_id bigint, label string>>"
_REQUEST_LOG_SCHEMA = """request_id bigint, requested_at timestamp_ntz, client_id bigint, service string,
    endpoint string, params string"""

SCHEMAS = {
    # Observation versions, appended on every fetch; row_id increases in fetch order.
    "observations": """
        row_id bigint, series_id string, obs_date date, value string, realtime_start date,
        realtime_end date, fetched_at timestamp_ntz""",
    # One row per series.
    "series_catalog": """
        series_id string, title string, frequency string, frequency_short string, units string,
        units_short string, seasonal_adjustment string, seasonal_adjustment_short string,
        last_updated string, observation_start date, observation_end date, popularity int,
        group_popularity int, realtime_start date, realtime_end date, release_id bigint,
        copyright_id string, notes string""",
    # Tags as listed for each series; may contain duplicate pairs.
    "series_tags": """
        series_id string, tag_name string, group_id string, created string, popularity int,
        notes string""",
    # The categories a series belongs to directly; may contain duplicate pairs.
    "series_categories": "series_id string, category_id bigint",
    # The category tree. A root's parent is null or the root itself.
    "categories": "category_id bigint, name string, parent_id bigint, related_ids array<bigint>",
    # Releases, with their sources and schedule.
    "releases": f"""
        release_id bigint, name string, realtime_start date, realtime_end date,
        press_release boolean, link string, notes string, sources array<{_SOURCE_STRUCT}>,
        release_dates array<date>""",
    # Line items of the published release tables, stored as trees.
    "release_elements": """
        element_id bigint, release_id bigint, series_id string, parent_id bigint, line string,
        element_type string, name string, indent_level string""",
    # Region boundaries as GeoJSON.
    "region_shapes": """
        shape_id bigint, region_type string, name string, feature_id string,
        geometry_json string, properties_json string""",
    # Regional cross-section values; row_id increases in listing order.
    "regional_values": """
        row_id bigint, series_group string, region_type string, title string, season string,
        units string, frequency string, obs_date date, region_name string, region_code string,
        value string, series_id string""",
    # Raw responses with their request parameters; response_id increases in fetch order.
    "api_responses": """
        response_id bigint, fetched_at timestamp_ntz, kind string, endpoint string,
        series_id string, release_id bigint, shape string, run_id bigint, page_cursor string,
        http_status int, payload string""",
    # Raw user requests, with their parameters as a JSON object.
    "request_log": _REQUEST_LOG_SCHEMA,
    # A separate log of listing and pagination requests.
    "listing_log": _REQUEST_LOG_SCHEMA,
    # Titles, items, tables of contents, timelines and events of the document archive.
    "archive_records": f"""
        record_id bigint, record_type string, parent_id bigint, seq int,
        title_info array<struct<title string>>,
        name_info array<struct<author_id bigint, name_part string, role string>>,
        subject struct<topic {_SUBJECTS_ARRAY}, theme {_SUBJECTS_ARRAY}, geographic {_SUBJECTS_ARRAY}>,
        origin_info struct<date_issued array<string>, issuance string, frequency string>,
        languages array<string>, genres array<string>, abstracts array<string>,
        type_of_resource string, access_condition string, url string""",
}
