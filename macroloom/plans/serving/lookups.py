"""Serve requests for individual catalog entries and their direct links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, substr, when

from macroloom.functions.core import select_by_code, lookup
from macroloom.functions.parameters import TEXT, NON_NEGATIVE_INTEGER
from macroloom.operators.catalog import explode_release_sources, normalize_catalog
from macroloom.operators.categories import category_relations
from macroloom.operators.endpoints import REALTIME_PARAMS, Endpoint, fill_default_period
from macroloom.operators.joins import lookup_join
from macroloom.operators.unions import union_all
from macroloom.operators.validation import parse_logged_requests
from macroloom.operators.vintages import PERIOD_COLUMNS, is_valid_in_period
from macroloom.plans.serving.directories import build_directory_entries
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize_for_join
from macroloom.sources.tables import LandedTables

_ID_PARAM_BY_PATH = {
    f"/{entity}": f"{entity}_id"
    for entity in ("series", "category", "release", "source")
}

RECORD_REQUEST = Endpoint(
    _ID_PARAM_BY_PATH,
    optional={
        **dict.fromkeys(_ID_PARAM_BY_PATH.values(), NON_NEGATIVE_INTEGER),
        "series_id": TEXT,
        **REALTIME_PARAMS,
    },
    kept=["endpoint", "requested_at"],
)
CATEGORY_REQUEST = Endpoint(
    None, required={"category_id": NON_NEGATIVE_INTEGER}, kept=["endpoint"]
)

_RELATION_BY_PATH = {"/category/children": "child", "/category/related": "related"}


def serve_entity_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve lookups of series, categories, releases and sources by id.

    Every request is returned, with the outcome ``found``, ``not_found`` or ``refused``.
    """
    landed = LandedTables(spark, data_dir)
    source_names = (
        explode_release_sources(landed["releases"])
        .groupBy("source_id")
        .agg(F.min("name"))
    )
    names_by_entity = {
        "series": landed["series_catalog"].select("series_id", "title"),
        "category": landed["categories"].select("category_id", "name"),
        "release": landed["releases"].select("release_id", "name"),
        "source": source_names,
    }
    directory = union_all(
        table.toDF("entity_id", "name").select(
            lit(entity).alias("entity"), col("entity_id").cast("string"), "name"
        )
        for entity, table in names_by_entity.items()
    ).withColumn("outcome", lit("found"))

    entity = substr("endpoint", lit(2))
    id_param = col("parameters")[concat(entity, lit("_id"))]
    is_valid_id = when(entity == "series", TEXT.value(id_param).isNotNull()).otherwise(
        NON_NEGATIVE_INTEGER.value(id_param).isNotNull()
    )
    raw_requests = landed["request_log"].where(
        col("endpoint").isin([f"/{name}" for name in names_by_entity])
    )
    requests = parse_logged_requests(raw_requests, "endpoint").select(
        "request_id",
        entity.alias("entity"),
        when(is_valid_id, id_param["text"]).alias("entity_id"),
    )
    failure_outcome = when(col("entity_id").isNull(), "refused").otherwise("not_found")
    return lookup_join(
        requests, directory, ["entity", "entity_id"], "request_id", "left"
    ).select(
        *requests.columns, coalesce("outcome", failure_outcome).alias("outcome"), "name"
    )


def serve_entity_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve lookups by id, returning the full record valid in each request's real-time period.

    The period defaults to the request date. The outcome is ``found``, ``not_found``, or
    ``outside_period`` if the entry was not valid on any day of the period. Record fields are
    populated only for found entries, and are null where they do not apply to the entity type.
    For a series, ``name`` is the title. Rejected requests are written to
    ``quarantine/entity_records``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = RECORD_REQUEST.admit(landed["request_log"], output, "entity_records")
    id_by_path = {
        path: col(name).cast("string") for path, name in _ID_PARAM_BY_PATH.items()
    }
    requests = fill_default_period(accepted).select(
        "request_id",
        substr("endpoint", lit(2)).alias("entity"),
        select_by_code(col("endpoint"), id_by_path).alias("entity_id"),
        *PERIOD_COLUMNS,
    )
    join_keys = ["entity", "entity_id"]
    record = col("record")
    # Records are wide, so filter to the requested keys at the scan.
    requested_records = _build_entity_records(landed).join(
        materialize_for_join(requests.select(join_keys).distinct()), join_keys, "semi"
    )
    is_valid = is_valid_in_period(record)
    outcome = when(record.isNull(), "not_found").when(is_valid, "found")
    return (
        lookup_join(requests, requested_records, join_keys, "request_id", "left")
        .withColumn("outcome", outcome.otherwise("outside_period"))
        .withColumn("record", when(is_valid, record))
        .select("request_id", *join_keys, "outcome", "record.*")
    )


def _build_entity_records(landed: LandedTables) -> DataFrame:
    """Build a ``record`` per ``entity`` and ``entity_id``, merging all four entity schemas."""
    series = (
        normalize_catalog(landed["series_catalog"])
        .withColumnsRenamed({"series_id": "entity_id", "title": "name"})
        .withColumn("entity", lit("series"))
    )
    directory_entries = build_directory_entries(landed).withColumn(
        "entity_id", col("entity_id").cast("string")
    )
    record = struct("*").dropFields("entity", "entity_id").alias("record")
    entries = directory_entries.unionByName(series, allowMissingColumns=True)
    return entries.select("entity", "entity_id", record)


def serve_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for a category's children or related categories."""
    landed = LandedTables(spark, data_dir)
    raw_requests = landed["request_log"].where(col("endpoint").isin(*_RELATION_BY_PATH))
    accepted = CATEGORY_REQUEST.read(raw_requests).accepted
    links = category_relations(landed["categories"])
    requests = accepted.withColumn(
        "relation", lookup(_RELATION_BY_PATH, col("endpoint"))
    )
    results = lookup_join(requests, links, ["category_id", "relation"], "request_id")
    return results.select("request_id", *links.columns)
