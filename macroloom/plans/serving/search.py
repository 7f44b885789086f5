"""Serve search requests against the series catalog."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    size,
    when,
)

from macroloom.functions.parameters import TEXT, one_of
from macroloom.functions.text import words
from macroloom.operators import serving
from macroloom.operators.catalog import FILTER_VARIABLES, SERIES_SORT_FIELDS
from macroloom.operators.endpoints import PAGING_PARAMS, REALTIME_PARAMS, Endpoint
from macroloom.operators.ranking import number_rows
from macroloom.operators.search import (
    SEARCH_TYPES,
    search_rank_order,
    find_top_hits,
    find_top_title_hits,
    find_wildcard_hits,
)
from macroloom.operators.selections import (
    SELECTION_COLUMNS,
    Matches,
    trait,
    traits,
    extract_traits,
    with_selection,
)
from macroloom.operators.sizing import override_parallelism, estimate_tasks_for_files
from macroloom.operators.unions import union_all
from macroloom.operators.vintages import PERIOD_COLUMNS
from macroloom.plans.serving.listings import LISTING_OPTIONS, series_sort_columns
from macroloom.plans.serving.tags import build_tag_predicates
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize
from macroloom.sources.search_index import SearchIndex
from macroloom.sources.series_records import merge_series_records, read_series_records
from macroloom.sources.tables import LandedTables

SEARCH_REQUEST = Endpoint(
    "/series/search",
    required={"search_text": TEXT},
    optional={"search_type": one_of(SEARCH_TYPES), **PAGING_PARAMS},
    defaults={"search_type": "full_text"},
)
INDEXED_SEARCH_REQUEST = replace(
    SEARCH_REQUEST,
    optional={
        **SEARCH_REQUEST.optional,
        **LISTING_OPTIONS,
        **REALTIME_PARAMS,
        "order_by": one_of(["search_rank", *SERIES_SORT_FIELDS]),
    },
    defaults={
        **SEARCH_REQUEST.defaults,
        **dict.fromkeys(("tag_names", "exclude_tag_names"), []),
        "order_by": "search_rank",
    },
)

# Postings and candidate hits have several times as many rows as the tags and request log.
_SEARCH_FAN_OUT = 4


def _get_search_requests(landed: LandedTables, search_type: str) -> DataFrame:
    accepted = SEARCH_REQUEST.read(landed["request_log"]).accepted
    return accepted.where(col("search_type") == search_type)


def serve_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve full-text title searches, ranked by matched word count and then popularity.

    Matching ignores case, punctuation and word order, but is accent-sensitive.
    """
    landed = LandedTables(spark, data_dir)
    searches = _get_search_requests(landed, "full_text").withColumn(
        "words", words(col("search_text"))
    )
    requests, queries = serving.deduplicate_paged_requests(searches, "words")
    hits = find_top_title_hits(queries, landed["series_catalog"], "question")
    pages = serving.paginate_matches(requests, hits, search_rank_order())
    return pages.select("request_id", "series_id", "matched_words", "position")


def serve_id_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve case-insensitive wildcard searches on series ids, where ``*`` matches any text."""
    landed = LandedTables(spark, data_dir)
    searches = serving.with_page_bounds(_get_search_requests(landed, "series_id"))
    requests = searches.withColumn("question", lower("search_text"))
    titles = landed["series_catalog"].select("series_id", "title")
    patterns = requests.select(col("question").alias("pattern")).distinct()
    hits = find_wildcard_hits(patterns, titles, "series_id").withColumnRenamed(
        "pattern", "question"
    )
    pages = serving.fan_out_pages(
        requests, number_rows(hits, ["question"], ["series_id"])
    )
    return pages.join(titles, "series_id").select(
        "request_id", "series_id", "title", "position"
    )


def serve_indexed_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve full-text searches of titles, units, notes and tags from the stored inverted index.

    Each search can set its own filter, tags, real-time period, sort and pagination. The default
    sort, ``search_rank``, orders by matched word count and then popularity, and defaults to
    descending; other sort fields default to ascending. Only postings for the query terms are read.
    The index is maintained by ``update_search_index``, and is built first if the output directory
    has none. Rejected requests are written to ``quarantine/indexed_search``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    num_tasks = estimate_tasks_for_files(
        landed["series_tags"], landed["request_log"], fan_out=_SEARCH_FAN_OUT
    )
    with override_parallelism(spark, num_tasks):
        return _paginate_indexed_search(landed, output)


def _paginate_indexed_search(landed: LandedTables, output: Output) -> DataFrame:
    index = SearchIndex(output)
    tags = landed["series_tags"]
    if not index.table.exists():
        responses = landed["api_responses"]
        index.update(
            merge_series_records(landed["series_catalog"], responses, output), tags
        )
    accepted = INDEXED_SEARCH_REQUEST.admit(
        landed["request_log"], output, "indexed_search"
    )
    default_sort_order = when(col("order_by") == "search_rank", "desc").otherwise("asc")
    searches = accepted.where(col("search_type") == "full_text").withColumns(
        {
            "words": words(col("search_text")),
            "sort_order": coalesce("sort_order", default_sort_order),
        }
    )
    filter_trait = trait(col("filter_variable"), col("filter_value"))
    selections = with_selection(
        searches, any_of=traits("word", "words"), **build_tag_predicates(filter_trait)
    )
    requests, queries = serving.deduplicate_paged_requests(
        selections, *SELECTION_COLUMNS, "words", "order_by", "sort_order"
    )
    postings = index.postings(queries.select(explode("words").alias("word")))
    hits = _find_indexed_hits(queries, postings, read_series_records(output), tags)
    pages = serving.paginate_matches(
        requests, hits, serving.requested_order("series_id")
    )
    return pages.select("request_id", "series_id", "matched_words", "position")


def _find_indexed_hits(
    queries: DataFrame, postings: DataFrame, records: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the hits that can appear on each query's pages, with their sort columns.

    Most searches need only the top-ranked hits, so they join only the top postings of their terms.
    With a filter or another sort order any hit can come first, so those searches use ``Matches``.
    """
    postings = materialize(postings.select("series_id", "word"))
    words_by_series = postings.groupBy("series_id").agg(
        collect_list("word").alias("held")
    )
    series_attributes = materialize(
        records.select(*SERIES_SORT_FIELDS).join(words_by_series, "series_id")
    )
    is_default_search = (
        expr("order_by = 'search_rank' AND sort_order = 'desc'")
        & (size("all_of") + size("none_of") == 0)
        & coalesce(*PERIOD_COLUMNS).isNull()
    )
    postings_with_popularity = postings.join(
        series_attributes.select("series_id", "popularity"), "series_id"
    )
    series_traits = [
        extract_traits(postings, "word"),
        extract_traits(series_attributes, *FILTER_VARIABLES),
        extract_traits(tags, "tag_name"),
    ]
    # Popularity is a 32-bit integer, so this sentinel ranks nulls below every known value.
    tiebreaker = coalesce("popularity", lit(-(2**32)))
    custom_queries = queries.where(~is_default_search).withColumn(
        "by_matches", col("order_by") == "search_rank"
    )
    custom_hits = Matches(
        custom_queries, union_all(series_traits), series_attributes
    ).series(series_attributes.withColumn("search_rank", tiebreaker), paged=True)
    matched_word_count = size(array_intersect("held", "words"))
    rank = col("matched_words") * 2**33 + tiebreaker
    sort_columns = series_sort_columns(search_rank=rank)
    return (
        find_top_hits(
            queries.where(is_default_search), postings_with_popularity, "question"
        )
        .withColumns({"order_by": lit("search_rank"), "sort_order": lit("desc")})
        .unionByName(
            custom_hits.withColumn("matched_words", matched_word_count),
            allowMissingColumns=True,
        )
        .select("question", "reach", "series_id", "matched_words", *sort_columns)
    )
