"""Tests for text I/O, atomic directory publishing, versioned tables and session helpers."""

import gzip
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal, write_text
from trialworks.functions.sql import is_in
from trialworks.jobs.ingest import FILES_PER_LOAD
from trialworks.operators.merge_rules import sum_counts, keep_latest, replace_groups
from trialworks.schema import CONNECTION_SCHEMA, RecordSchema
from trialworks.session import default_settings, map_concurrently
from trialworks.sources import catalog, folders, text
from trialworks.sources.tables import collect_bounded, create_local_dataframe
from trialworks.sources.versioned import VersionedTable, collect_partition_ids

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "150",
    "spark.sql.files.openCostInBytes": "1",
}


def test_catalog_schemas_match_parquet_schemas(spark, small_tables):
    for table in vars(catalog).values():
        if isinstance(table, catalog.Table):
            stored_df = spark.read.parquet(table.path_in(small_tables))
            assert dict(table.read(spark, small_tables).dtypes) == dict(
                stored_df.dtypes
            )


def test_schema_file_and_column_types_give_the_same_schema(
    spark, small_tables, tmp_path
):
    declarations = (
        catalog.ATTRIBUTE_LINES.read(spark, small_tables).orderBy("line_no").collect()
    )
    path = write_text(
        tmp_path / "schema.txt", [*[row.line for row in declarations], ""]
    )
    with default_settings(spark, TINY_SPLITS_CONF):
        assert text.read_schema(spark, path) == CONNECTION_SCHEMA
    connections_df = catalog.CONNECTIONS.read(spark, small_tables)
    assert (
        RecordSchema.from_column_types(connections_df, ignore=["conn_id"])
        == CONNECTION_SCHEMA
    )


@pytest.mark.parametrize(
    "lines",
    [[], ["no colon"], ["a: symbolic.", "A: continuous."], ["label: symbolic."]],
)
def test_invalid_schema_files_are_rejected(lines):
    with pytest.raises(ValueError):
        RecordSchema.from_declarations(lines)


@pytest.mark.parametrize("max_broadcast", [text.MAX_BROADCAST_SPLITS, 1])
def test_line_ids_are_independent_of_input_splits(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(text, "MAX_BROADCAST_SPLITS", max_broadcast)
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 121)]
    write_text(tmp_path / "a.csv", lines[:70])
    write_text(tmp_path / "b.csv", lines[70:110])
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("\n".join(lines[110:]).encode()))
    with default_settings(spark, TINY_SPLITS_CONF):
        numbered_df = text.read_numbered_lines(spark, str(tmp_path))
    assert_rows_equal(numbered_df.select("line_id", "line"), enumerate(lines, start=1))


def test_large_file_name_filter_prunes_other_files(spark, tmp_path):
    write_text(tmp_path / "wanted lines.csv", ["a"])
    target_file = text.list_files(spark, str(tmp_path)).first().file_name
    # Deliberately corrupted for the test: reading this file would fail.
    (tmp_path / "other.csv.gz").write_bytes(b"not gzip")
    file_names = [
        target_file,
        *[f"{target_file}.{i}" for i in range(1, FILES_PER_LOAD)],
    ]
    lines_df = text.read_lines(spark, str(tmp_path)).filter(
        is_in("file_name", file_names)
    )
    assert_rows_equal(text.with_line_ids(lines_df), [(1, target_file, "a")])


def test_line_keys_are_independent_of_file_names(spark, tmp_path):
    for subdir, (first_file, second_file) in {"before": "ab", "after": "ba"}.items():
        write_text(tmp_path / subdir / first_file, ["same", "same", "third"])
        write_text(tmp_path / subdir / second_file, ["fourth"])
    before = text.read_keyed_lines(spark, str(tmp_path / "before")).collect()
    assert len({row.line_id for row in before}) == 4
    assert_rows_equal(text.read_keyed_lines(spark, str(tmp_path / "after")), before)


def test_long_report_parts_are_concatenated_into_one_ordered_file(spark, output):
    rows = [(7, line_no, f"text {line_no}") for line_no in range(1, 200)] + [
        (-2, 1, "")
    ]
    text.write_reports(
        create_local_dataframe(spark, rows[::-1], catalog.REPORT_LINES.columns),
        output,
        50,
    )
    (report_file,) = Path(output, "experiment_id=7").glob("part-*")
    assert report_file.read_text().splitlines() == [line for _, _, line in rows[:-1]]
    assert_rows_equal(text.read_reports(spark, output), rows)


def test_unpartitioned_report_files_are_separate_experiments(spark, tmp_path):
    write_text(tmp_path / "first", ["a", "b"])
    write_text(tmp_path / "second", ["c"])
    lines_df = text.read_reports(spark, str(tmp_path))
    assert_rows_equal(
        lines_df.select("line_no", "line"), [(1, "a"), (2, "b"), (1, "c")]
    )
    assert lines_df.select("experiment_id").distinct().count() == 2


def test_failed_job_publishes_nothing(spark, output, tmp_path):
    with pytest.raises(ZeroDivisionError), folders.publishing(
        spark, output
    ) as staging_dir:
        folders.write_small_file(spark, f"{staging_dir}/half", "written")
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())


def test_existing_output_requires_replace_and_is_backed_up(spark, output, tmp_path):
    write_text(Path(output, "precious"), ["kept"])
    with pytest.raises(FileExistsError), folders.publishing(spark, output):
        pytest.fail("the job must not start")
    with folders.publishing(spark, output, replace=True) as staging_dir:
        folders.write_small_file(spark, f"{staging_dir}/new", "text")
    assert folders.list_child_names(spark, output) == ["new"]
    assert [path.read_text() for path in tmp_path.glob("_replaced-*/precious")] == [
        "kept\n"
    ]


def test_cluster_requires_checkpoint_dir(tmp_path):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_work_folder(fake_spark, "table")
    context.getCheckpointDir = lambda: str(tmp_path)
    assert Path(folders.new_work_folder(fake_spark, "table")).is_relative_to(tmp_path)


def test_work_folders_are_under_checkpoint_dir(tmp_path):
    fake_spark = SimpleNamespace(conf={"spark.checkpoint.dir": str(tmp_path)})
    assert Path(folders.new_work_folder(fake_spark, "table")).is_relative_to(tmp_path)


def test_collect_bounded_enforces_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (sum_counts(["a", "b"]), [(1, 1, 9), (1, 2, 2), (2, 1, 20)]),
        (keep_latest(["a", "b"]), [(1, 1, 8), (1, 2, 2), (2, 1, 16)]),
        (replace_groups(["a"], spread_by="b"), [(1, 1, 8), (2, 1, 16)]),
    ],
)
def test_versions_merge_across_snapshots_and_ignore_replays(
    spark, output, merge, expected
):
    schema = "a int, b int, n long"
    table = VersionedTable(spark, output, schema, merge, "a", changes_per_compaction=1)
    assert table.read().isEmpty()
    changes = [[(1, 1, 1), (1, 2, 2)], [(2, 1, 4)], [(1, 1, 8)], [(2, 1, 16)]]
    for version, rows in enumerate(changes):
        change_df = create_local_dataframe(spark, rows, table.columns)
        assert table.apply(change_df, version)
        assert not table.apply(change_df, version)
    assert len(folders.list_child_names(spark, output, "*/merged")) == 1
    assert_rows_equal(table.read(), expected)


def test_change_reads_and_compacts_only_the_affected_partition(spark, output):
    table = VersionedTable(
        spark,
        output,
        "id long, n long",
        sum_counts(["id"]),
        "id",
        changes_per_compaction=1,
    )
    table.apply(spark.range(0, 20_000, 100).selectExpr("id", "1L AS n"))
    change_df = create_local_dataframe(spark, [(5000, 1)], table.columns)
    for _ in range(2):
        table.apply(change_df)
    partitions_written = {path.name for path in Path(output).glob("*[12]/*/part=*")}
    partitions_read = {
        Path(file).parent.name
        for file in table.read(collect_partition_ids(change_df, "id")).inputFiles()
    }
    assert partitions_written == partitions_read == {"part=4"}
    assert [Path(folder).name for folder in table.superseded()] == ["part=4"] * 2
    assert_rows_equal(
        table.read(), [(key, 3 if key == 5000 else 1) for key in range(0, 20_000, 100)]
    )


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with default_settings(spark, {configured_key: "3", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with ExitStack() as stack:
        with default_settings(spark, {conf_key: "99"}):
            stack.enter_context(default_settings(spark, {conf_key: "99"}))
        assert spark.conf.get(conf_key) == "99"
    assert spark.conf.get(conf_key, None) is None


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
