"""Tests for output tables and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from macroloom.sources import output as output_module
from macroloom.sources import scratch
from macroloom.sources.merging import KeepLastWrite, KeepLatest
from macroloom.sources.output import Output, Table
from tests.tables import make_df, collect_sorted_rows


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path))


def test_failed_write_leaves_previous_version_readable(spark, output):
    table = output.table("numbers").replace(spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "IF(id > 6, raise_error('stopped on purpose'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(table.upsert(spark.range(3, 4)).read()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_replace_retains_superseded_files(spark, output, tmp_path):
    table = output.table("numbers").replace(spark.range(2))
    previous_df = table.read()
    assert collect_sorted_rows(table.replace(spark.range(5, 6)).read()) == [(5,)]
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    assert table.superseded() == [f"{tmp_path}/numbers/000000001-full"]


def test_reading_missing_table_raises(output):
    assert not output.table("none").exists()
    with pytest.raises(FileNotFoundError):
        output.table("none").read()


@pytest.mark.parametrize("rows", [[], [("007", 1), ("a/b", 2), (None, 3)]])
def test_partitioned_table_preserves_column_order_and_types(spark, output, rows):
    table = output.table("coded", folder_by=["code"])
    stored_df = table.replace(make_df(spark, "code string, n int", rows)).read()
    assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (
        [("code", "string"), ("n", "int")],
        rows,
    )


def test_upsert_replaces_all_rows_with_matching_keys(spark, output):
    table = output.table("lines", KeepLastWrite(["key"]))
    initial_rows = [("x", 1), ("y", 1), ("x", 2), ("x", 3)]
    for rows in (initial_rows, [("p", 1), ("q", 2), ("r", 2)], [("z", 2)]):
        table.upsert(make_df(spark, "note string, key int", rows))
    assert collect_sorted_rows(table.read()) == [("p", 1), ("x", 3), ("z", 2)]


def test_merge_rule_still_applies_after_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(output_module, "MAX_CHANGE_FOLDERS", 2)
    table = output.table("best", KeepLatest(["key"], ["score"]))
    for score in (3, 9, 1, 9, 4):
        table.upsert(make_df(spark, "key int, score int", [(1, score), (score, 0)]))
    assert collect_sorted_rows(table.read()) == [(1, 9), (3, 0), (4, 0), (9, 0)]
    assert table.superseded()


def test_table_can_be_read_and_compacted_from_path_alone(spark, output):
    merge_rule = KeepLatest(["key"], ["score"], least=["low"], greatest=["high"])
    for row in (
        (1, 2, "best", 5, 5),
        (1, None, "unscored", 4, None),
        (1, 1, "worse", 6, 6),
    ):
        table = output.table("best", merge_rule, folder_by=["key"])
        table.upsert(
            make_df(spark, "key int, score int, note string, low int, high int", [row])
        )
    reopened_table = Table(spark, table.path)
    assert collect_sorted_rows(reopened_table.read()) == [(1, 2, "best", 4, 6)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{reopened_table.compact()}/key=1")
    ) == [(2, "best", 4, 6)]


def test_default_output_path_is_unique_under_shared_folder(spark):
    assert Output(spark).path.startswith(scratch.get_shared_folder(spark))
    assert Output(spark).path != Output(spark).path


def test_cluster_never_falls_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (1000, False)])
def test_join_side_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, capsys, size, is_broadcast
):
    monkeypatch.setattr(scratch, "BROADCAST_TEXT_BYTES", 500)
    spark.range(5000).join(
        scratch.materialize_for_join(spark.range(size)), "id"
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
