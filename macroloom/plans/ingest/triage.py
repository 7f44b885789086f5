"""Initial validation of all fetched responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macroloom.sources.loading import deduplicate_responses
from macroloom.sources.output import Output
from macroloom.sources.payloads.envelope import OK, classify_responses
from macroloom.sources.scratch import cached
from macroloom.sources.tables import LandedTables


def triage_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each response as usable or failed to surface failures before loading.

    The outcome is the first match among ``http_error``, ``malformed``, ``missing``, ``empty`` and
    ``no_region``, otherwise ``ok``. Usable responses are written to ``usable_responses``,
    partitioned by kind, and failed responses to ``quarantine/responses`` with their payload.
    """
    output = Output(spark, output_dir)
    usable = output.table("usable_responses", folder_by=["kind"])
    failed = output.quarantine("responses")
    with cached(
        classify_responses(
            deduplicate_responses(LandedTables(spark, data_dir)["api_responses"])
        )
    ) as triaged:
        usable.replace(triaged.where(col("outcome") == OK))
        failed.replace(triaged.where(col("outcome") != OK))
    outcomes = usable.read().unionByName(failed.read())
    return outcomes.select("response_id", "kind", "outcome", "entry_count")
