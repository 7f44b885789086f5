"""Serving jobs for tag endpoints and series-by-tag lookups."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    format_string,
    lit,
    size,
    struct,
    when,
)

from macroloom.functions.clock import epoch_micros
from macroloom.functions.core import select_by_code, string_array
from macroloom.functions.parameters import TAG_LIST, TEXT, NON_NEGATIVE_INTEGER, one_of
from macroloom.functions.text import split_distinct_words, words
from macroloom.operators import serving
from macroloom.operators.endpoints import (
    REALTIME_PARAMS,
    SORTED_PAGING_PARAMS,
    Endpoint,
    fill_default_period,
)
from macroloom.operators.joins import FAN_OUT_ROWS, lookup_join, salted_join
from macroloom.operators.ranking import directional_order, number_rows
from macroloom.operators.search import find_wildcard_hits
from macroloom.operators.selections import (
    SELECTION_COLUMNS,
    Matches,
    trait,
    traits,
    extract_traits,
    with_selection,
)
from macroloom.operators.sizing import (
    override_parallelism,
    estimate_tasks_for_files,
    estimate_tasks_for_rows,
)
from macroloom.operators.tag_periods import count_tags_in_periods, canonicalize_periods
from macroloom.operators.tags import TAG_SORT_FIELDS, build_tag_directory
from macroloom.operators.unions import union_all
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize
from macroloom.sources.tables import LandedTables

TAG_SERIES_REQUEST = Endpoint(
    "/tags/series",
    required={"tag_names": TAG_LIST},
    optional={"exclude_tag_names": TAG_LIST, **SORTED_PAGING_PARAMS},
    defaults={"exclude_tag_names": []},
)
RELATED_TAGS_REQUEST = Endpoint(
    "/related_tags",
    required=TAG_SERIES_REQUEST.required,
    optional={**TAG_SERIES_REQUEST.optional, "tag_group_id": TEXT},
    defaults={**TAG_SERIES_REQUEST.defaults, "sort_order": "asc"},
)

_LIST_OPTIONS = {
    "tag_group_id": TEXT,
    "order_by": one_of(TAG_SORT_FIELDS),
    **REALTIME_PARAMS,
    **SORTED_PAGING_PARAMS,
}
_OWNER_PARAMS = {
    "category_id": NON_NEGATIVE_INTEGER,
    "release_id": NON_NEGATIVE_INTEGER,
}

TAG_SEARCH_REQUEST = Endpoint(
    "/tags",
    optional={"search_text": TEXT, "tag_names": TAG_LIST, **_LIST_OPTIONS},
    defaults={"order_by": "series_count", "sort_order": "asc"},
)
SEARCH_TAGS_REQUEST = Endpoint(
    "/series/search/tags",
    required={"series_search_text": TEXT},
    optional={"tag_search_text": TEXT, "tag_names": TAG_LIST, **_LIST_OPTIONS},
    defaults=TAG_SEARCH_REQUEST.defaults,
)
RELATED_SEARCH_REQUEST = replace(
    RELATED_TAGS_REQUEST,
    optional={"exclude_tag_names": TAG_LIST, "search_text": TEXT, **_LIST_OPTIONS},
    defaults={**TAG_SEARCH_REQUEST.defaults, **TAG_SERIES_REQUEST.defaults},
    kept=["requested_at"],
)
TAG_LISTING_REQUEST = Endpoint(
    {
        "/tags": None,
        "/category/tags": "category_id",
        "/release/tags": "release_id",
        "/series/tags": "series_id",
    },
    optional={**TAG_SEARCH_REQUEST.optional, **_OWNER_PARAMS, "series_id": TEXT},
    defaults={"order_by": "series_count", "sort_order": "desc"},
    kept=["endpoint", "requested_at"],
)
DRILLDOWN_REQUEST = replace(
    TAG_LISTING_REQUEST,
    path={
        "/category/related_tags": "category_id",
        "/release/related_tags": "release_id",
        "/series/search/related_tags": "series_search_text",
    },
    required=TAG_SERIES_REQUEST.required,
    optional={
        **dict.fromkeys(("series_search_text", "search_text", "tag_search_text"), TEXT),
        "exclude_tag_names": TAG_LIST,
        **_OWNER_PARAMS,
        **_LIST_OPTIONS,
    },
    defaults={**TAG_LISTING_REQUEST.defaults, **TAG_SERIES_REQUEST.defaults},
)

# Trait shared by all tagged series.
_TAGGED_TRAIT = "tagged"
# Fan-out estimate: a tag row is counted in about four scopes, at both ends of its validity period.
_COUNTS_PER_TAG_ROW = 8

# Takes queries and candidate tags, and returns `tag_name` and `series_count` rows per `selection`.
# If a selection has a candidate list (`needed`), tags outside that list may be omitted.
TagCounter = Callable[[DataFrame, DataFrame], DataFrame]


def serve_tag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for catalog series that have all required tags and no excluded tags.

    ``match_count`` is the number of matches before pagination.
    """
    landed = LandedTables(spark, data_dir)
    accepted = TAG_SERIES_REQUEST.read(landed["request_log"]).accepted
    requests, queries = serving.deduplicate_paged_requests(
        with_selection(accepted, **build_tag_predicates()), *SELECTION_COLUMNS
    )
    titles = landed["series_catalog"].select("series_id", "title")
    matches = Matches(queries, extract_traits(landed["series_tags"], "tag_name"))
    matched_series = matches.series(titles.select("series_id")).select(
        "question", "series_id"
    )
    ranked = number_rows(matched_series, ["question"], ["series_id"])
    pages = serving.fan_out_pages(requests, ranked, reverse=serving.is_descending())
    return pages.join(titles, "series_id").select(
        "request_id",
        "series_id",
        "title",
        "position",
        col("group_size").alias("match_count"),
    )


def build_tag_predicates(*extra_traits: Column) -> dict[str, Column]:
    """Build predicates from ``tag_names``, ``exclude_tag_names`` and any extra required traits."""
    required_traits = concat(
        traits("tag_name", "tag_names"), array(*extra_traits).cast("array<string>")
    )
    return {
        "all_of": required_traits,
        "none_of": traits("tag_name", "exclude_tag_names"),
    }


def serve_related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for the other tags on series matching a tag filter, sorted by series count."""
    landed = LandedTables(spark, data_dir)
    tags = landed["series_tags"]
    # Count each tag row under its own group and under the null group, which means no group filter.
    scope = struct("tag_group_id")
    scoped_tags = tags.withColumn("tag_group_id", explode(array("group_id", lit(None))))
    accepted = RELATED_TAGS_REQUEST.read(landed["request_log"]).accepted.withColumn(
        "scope", scope
    )
    requests, queries = serving.deduplicate_paged_requests(
        with_selection(accepted, "scope", **build_tag_predicates()),
        *SELECTION_COLUMNS,
        "scope",
        "sort_order",
    )
    related_tags = (
        Matches(queries, extract_traits(tags, "tag_name"))
        .tag_counts(scoped_tags.withColumn("scope", scope), on=["scope"])
        .join(queries, "selection")
        .where(~_is_required_tag())
        .select("question", "reach", "sort_order", "tag_name", "series_count")
    )
    order = [
        *directional_order(col("series_count"), serving.is_descending()),
        "tag_name",
    ]
    pages = serving.paginate_matches(requests, related_tags, order)
    return pages.select("request_id", "tag_name", "series_count", "position")


def serve_related_tag_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve related-tag requests, each with its own period, search terms, sort order and page.

    Catalog series are counted only if valid in the real-time period (default: the request date).
    Search terms and group filter tags as in ``serve_tag_search`` and do not filter series.
    Rejected requests are written to ``quarantine/related_tag_search``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = RELATED_SEARCH_REQUEST.admit(
        landed["request_log"], output, "related_tag_search"
    )
    requests = with_selection(
        _with_canonical_period(landed, accepted), **build_tag_predicates()
    )
    counter = _bitmap_tag_counter(
        landed, extract_traits(landed["series_tags"], "tag_name")
    )
    no_name_filter = lit(None).cast("array<string>")
    return _paginate_tags(
        landed, requests, counter, no_name_filter, words(col("search_text"))
    )


def serve_search_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for the tags on series matching a text search, with a series count per tag.

    Takes the same options as ``serve_tag_search``, with ``tag_search_text`` in place of
    ``search_text``. Rejected requests are written to ``quarantine/search_tags``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = SEARCH_TAGS_REQUEST.admit(landed["request_log"], output, "search_tags")
    requests = with_selection(accepted, any_of=_search_word_traits())
    terms = words(col("tag_search_text"))
    counter = _bitmap_tag_counter(landed, _title_word_traits(landed))
    pages = _paginate_tags(landed, requests, counter, col("tag_names"), terms)
    return pages.select("request_id", "tag_name", "series_count", "position")


def serve_tag_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for tags, optionally filtered by name, group or search terms.

    Every word of ``search_text`` must occur in the tag's name or notes. A real-time period
    excludes catalog series that were not valid during it. Rejected requests are written to
    ``quarantine/tag_search``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = TAG_SEARCH_REQUEST.admit(landed["request_log"], output, "tag_search")
    requests = with_selection(accepted, all_of=string_array([_TAGGED_TRAIT]))
    terms = words(col("search_text"))
    counter = _period_tag_counter(landed, _build_tagged_traits(landed))
    pages = _paginate_tags(landed, requests, counter, col("tag_names"), terms)
    return pages.select(
        "request_id",
        "position",
        "tag_name",
        "group_id",
        "series_count",
        "popularity",
        "created",
    )


def serve_tag_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve ``listing_log`` requests for all tags or the tags of a category, release or series.

    Catalog series are counted only if valid in the real-time period (default: the request date).
    Requests for a single series return catalog-wide counts. Tags can be filtered by name, by
    group, and by whitespace-separated terms that must all occur in their name or notes. Rejected
    requests are written to ``quarantine/tag_listings``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = TAG_LISTING_REQUEST.admit(landed["listing_log"], output, "tag_listings")
    scope = coalesce(_owner_trait(TAG_LISTING_REQUEST), lit(_TAGGED_TRAIT))
    requests = with_selection(
        _with_canonical_period(landed, accepted), all_of=array(scope)
    )
    scopes = [
        _build_tagged_traits(landed),
        _series_owner_traits(landed),
        extract_traits(landed["series_tags"], "series_id"),
    ]
    terms = split_distinct_words(col("search_text"))
    return _paginate_tags(
        landed, requests, _period_tag_counter(landed, *scopes), col("tag_names"), terms
    )


def serve_tag_drilldowns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for related tags within a category, release or search filtered by tags.

    Period, filters and sorting work as in ``serve_tag_listings``; those filters apply to tags,
    never to series. Rejected requests are written to ``quarantine/tag_drilldowns``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = DRILLDOWN_REQUEST.admit(landed["listing_log"], output, "tag_drilldowns")
    is_search = col("endpoint").startswith("/series/search/")
    requests = with_selection(
        _with_canonical_period(landed, accepted),
        any_of=when(is_search, _search_word_traits()),
        **build_tag_predicates(when(~is_search, _owner_trait(DRILLDOWN_REQUEST))),
    )
    scopes = [
        _series_owner_traits(landed),
        _title_word_traits(landed),
        extract_traits(landed["series_tags"], "tag_name"),
    ]
    search_text = when(is_search, col("tag_search_text")).otherwise(col("search_text"))
    no_name_filter = lit(None).cast("array<string>")
    counter = _bitmap_tag_counter(landed, *scopes)
    return _paginate_tags(
        landed, requests, counter, no_name_filter, split_distinct_words(search_text)
    )


def _with_canonical_period(landed: LandedTables, requests: DataFrame) -> DataFrame:
    """Fill in default real-time periods and canonicalize those that cover the same series."""
    return canonicalize_periods(fill_default_period(requests), landed["series_catalog"])


def _owner_trait(endpoint: Endpoint) -> Column:
    """Return the trait for the parameter that the request's endpoint path requires."""
    traits_by_path = {
        path: trait(name, col(name)) for path, name in endpoint.path.items() if name
    }
    return select_by_code(col("endpoint"), traits_by_path)


def _search_word_traits() -> Column:
    return traits("word", words(col("series_search_text")))


def _is_required_tag() -> Column:
    return array_contains("all_of", trait("tag_name", col("tag_name")))


def _build_tagged_traits(landed: LandedTables) -> DataFrame:
    return landed["series_tags"].select("series_id", lit(_TAGGED_TRAIT).alias("trait"))


def _series_owner_traits(landed: LandedTables) -> DataFrame:
    category_traits = extract_traits(landed["series_categories"], "category_id")
    return category_traits.unionByName(
        extract_traits(landed["series_catalog"], "release_id")
    )


def _title_word_traits(landed: LandedTables) -> DataFrame:
    title_words = landed["series_catalog"].withColumn(
        "word", explode(words(col("title")))
    )
    return extract_traits(title_words, "word")


def _bitmap_tag_counter(landed: LandedTables, *series_traits: DataFrame) -> TagCounter:
    """Return a tag counter for selections that combine any of the given traits."""
    tags = landed["series_tags"]
    catalog = landed["series_catalog"]

    def count_tags(queries: DataFrame, candidate_tags: DataFrame) -> DataFrame:
        return Matches(queries, union_all(series_traits), catalog).tag_counts(
            tags, needed=candidate_tags
        )

    return count_tags


def _period_tag_counter(landed: LandedTables, *scopes: DataFrame) -> TagCounter:
    """Return a tag counter for single-trait selections that differ only by period."""
    tags = landed["series_tags"]
    catalog = landed["series_catalog"]
    return lambda queries, _: count_tags_in_periods(
        queries, union_all(scopes), tags, catalog
    )


def _paginate_tags(
    landed: LandedTables,
    selection_requests: DataFrame,
    count_tags: TagCounter,
    tag_names: Column,
    terms: Column,
) -> DataFrame:
    """Return each request's page of tags for its selection, excluding its required tags.

    A tag must be in ``tag_names`` and match all ``terms``. Either filter is skipped when null.
    """
    tags = landed["series_tags"]
    requests, queries = serving.deduplicate_paged_requests(
        selection_requests.withColumns(
            {"names": tag_names, "terms": coalesce(terms, string_array([]))}
        ),
        *SELECTION_COLUMNS,
        *("names", "terms", "tag_group_id", "order_by", "sort_order"),
    )
    directory = build_tag_directory(tags).withColumnRenamed(
        "series_count", "overall_count"
    )
    with override_parallelism(
        landed.spark, estimate_tasks_for_files(tags, fan_out=_COUNTS_PER_TAG_ROW)
    ):
        term_matches = materialize(_match_tags_by_terms(queries, tags))
        counts = count_tags(
            queries, _candidate_tags_by_selection(queries, term_matches)
        )
        enriched_counts = materialize(
            lookup_join(counts, directory, ["tag_name"], spread_by="selection")
        )
    queries_without_terms = queries.where(size("terms") == 0)
    search_results = term_matches.join(enriched_counts, ["selection", "tag_name"])
    is_single_series = exists(
        "all_of", lambda required_trait: required_trait.startswith("series_id=")
    )
    series_count = when(is_single_series, col("overall_count")).otherwise(
        col("series_count")
    )
    tag_columns = ("series_count", "group_id", "popularity", "created")
    text_sort_keys = {"name": col("tag_name"), "group_id": col("group_id")}
    numeric_sort_keys = {name: col(name) for name in ("series_count", "popularity")}
    numeric_sort_keys["created"] = epoch_micros(col("created"))
    matches = (
        salted_join(
            enriched_counts, queries_without_terms, ["selection"], spread_by="tag_name"
        )
        .unionByName(search_results)
        .where(~_is_required_tag())
        .where(col("names").isNull() | array_contains("names", col("tag_name")))
        .where(col("tag_group_id").isNull() | (col("group_id") == col("tag_group_id")))
        .withColumn("series_count", series_count)
        .select(
            "question",
            "reach",
            "tag_name",
            *tag_columns,
            *serving.sort_columns(text_sort_keys, numeric_sort_keys),
        )
    )
    result_sizes = (
        enriched_counts.groupBy("selection")
        .count()
        .join(queries_without_terms, "selection")
    )
    rows_to_sort = (
        result_sizes.agg(F.sum("count")).first()[0] or 0
    ) + term_matches.count()
    with override_parallelism(
        landed.spark, estimate_tasks_for_rows(landed.spark, rows_to_sort)
    ):
        pages = serving.paginate_matches(
            requests, matches, serving.requested_order("tag_name")
        )
    return pages.select("request_id", "tag_name", "position", *tag_columns)


def _candidate_tags_by_selection(
    queries: DataFrame, term_matches: DataFrame
) -> DataFrame:
    """Collect candidate tags (``needed``) for selections whose queries all have search terms."""
    min_term_counts = queries.groupBy("selection").agg(
        F.min(size("terms")).alias("fewest")
    )
    return (
        min_term_counts.where("fewest > 0")
        .join(term_matches.select("selection", "tag_name"), "selection", "left")
        .groupBy("selection")
        .agg(collect_set("tag_name").alias("needed"))
    )


def _match_tags_by_terms(queries: DataFrame, tags: DataFrame) -> DataFrame:
    """Pair each query with every ``tag_name`` whose name or notes contain all its ``terms``.

    Terms contain no whitespace, so they can be matched against the tag vocabulary instead of
    the full text of each tag's notes.
    """
    terms = queries.select("question", explode("terms").alias("term"))
    patterns = terms.select("question", format_string("*%s*", "term").alias("pattern"))
    tag_texts = tags.select(
        "tag_name", concat_ws(" ", "tag_name", "notes").alias("text")
    ).distinct()
    word = explode(split_distinct_words(col("text"))).alias("word")
    tag_words = materialize(tag_texts.select("tag_name", word))
    vocabulary = tag_words.select("word").distinct()
    # The literal substring check prevents a `*` inside a term from acting as a wildcard.
    matched_words = find_wildcard_hits(
        patterns.select("pattern").distinct(), vocabulary, "word"
    ).where("contains(word, substr(pattern, 2, length(pattern) - 2))")
    pattern_tags = salted_join(tag_words, matched_words, ["word"], spread_by="tag_name")
    distinct_pattern_tags = materialize(
        pattern_tags.select("pattern", "tag_name").distinct()
    )
    matches = salted_join(
        patterns, distinct_pattern_tags, ["pattern"], "question", per_salt=FAN_OUT_ROWS
    )
    match_counts = (
        matches.groupBy("question", "tag_name").count().join(queries, "question")
    )
    return match_counts.where(col("count") == size("terms")).drop("count")
