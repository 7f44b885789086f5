"""Tests for physical plan properties that affect performance at scale but not query results."""

import pytest
from pyspark.sql.functions import col

from macroloom.operators.ranking import prune_to_top_rows
from macroloom.plans import archive, catalog, requests, series, vintages

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job) -> str:
        job(spark, sample_dir).explain("formatted")
        plan = capsys.readouterr().out
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        return plan

    return explain


def test_date_filters_are_pushed_down_and_unused_columns_are_pruned(plan_of):
    plan = plan_of(vintages.realtime_period_rows)
    assert "GreaterThanOrEqual(obs_date,2020-01-01)" in plan
    assert "LessThanOrEqual(realtime_start,2024-11-30)" in plan
    assert "fetched_at" not in plan


def test_subject_index_prunes_abstracts_column(plan_of):
    assert "abstracts" not in plan_of(archive.archive_subjects)


def test_resampling_shares_shuffles_across_frequencies(plan_of):
    plan = plan_of(series.resample_calendar)
    assert plan.count(") Exchange") == 2
    assert "partial_max" in plan


def test_year_ago_baseline_uses_one_scan_and_one_window(plan_of):
    plan = plan_of(series.units_year_ago)
    assert (plan.count("observations.parquet"), plan.count(") Window\n")) == (1, 1)


def test_vintage_range_join_uses_sort_merge_join(plan_of):
    assert "SortMergeJoin" in plan_of(vintages.vintage_matrix)


def test_top_n_prunes_rows_before_shuffle(plan_of):
    def build_pruned_df(spark, _):
        df = spark.range(100_000).withColumn("key", col("id") % 2)
        return prune_to_top_rows(df, ["key"], ["id"], col("key") + 1)

    assert "10, Partial" in plan_of(catalog.category_top_series)
    assert "100, Partial" in plan_of(build_pruned_df)


@pytest.mark.parametrize(
    ("job", "parser", "times"),
    [
        (requests.validate_request_codes, "parseJson", 1),
        (requests.normalize_requests, "parseJson", 1),
        (requests.frequency_aliases, "parseJson", 1),
        (vintages.history_from_snapshots, "from_json", 2),
    ],
)
def test_filter_pushdown_does_not_duplicate_json_parsing(plan_of, job, parser, times):
    assert plan_of(job).count(parser) == times
