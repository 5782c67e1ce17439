from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from growthledger.operators.small import create_small_df
from growthledger.sources.schemas import SCHEMAS
from growthledger.storage import facts
from growthledger.storage.folders import (
    CHECKPOINT_SETTING,
    materialize,
    staged,
    temporary_steps,
    new_scratch_folder,
)
from growthledger.storage.table import Batch, StoredTable
from growthledger.storage.workbook import (
    UnknownSheet,
    Workbook,
    UpsertSummary,
    unpivot_to_cells,
)
from tests.support import day, collect_sorted_rows

JAN, FEB = day("2024-01-01"), day("2024-02-01")
D1, D2, D3, D4 = (day(f"2024-03-0{day_of_month}") for day_of_month in range(1, 5))
INITIAL_ROWS = [(1, JAN, "a"), (2, FEB, "b"), (None, None, "c")]


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, values, "id INT, month DATE, value STRING"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), partition_by="month")
    table.overwrite(rows(*INITIAL_ROWS))
    return table


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_folder(spark, "job").startswith(f"{checkpoint_dir}/job-")
    assert new_scratch_folder(spark, "job") != new_scratch_folder(spark, "job")


def test_staged_files_are_deleted_on_exit(spark):
    with staged(spark.range(5)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert staged_df.count() == 5 and file.exists()
    assert not file.parent.exists() and file.parent.parent.exists()


def test_replace_does_not_rewrite_other_partitions(table, rows):
    original_files = table.read([FEB, None]).inputFiles()
    table.replace([JAN], rows((5, JAN, "e")))
    assert collect_sorted_rows(table.read()) == [
        (2, FEB, "b"),
        (5, JAN, "e"),
        (None, None, "c"),
    ]
    assert sorted(table.read([FEB, None]).inputFiles()) == sorted(original_files)


def test_upsert_moves_rows_between_partitions_and_matches_null_keys(table, rows):
    original_files = table.read([FEB]).inputFiles()
    table.upsert(
        rows((1, FEB, "moved"), (None, None, "changed"), (3, JAN, "new")), ["id"]
    )
    assert collect_sorted_rows(table.read()) == [
        (1, FEB, "moved"),
        (2, FEB, "b"),
        (3, JAN, "new"),
        (None, None, "changed"),
    ]
    assert set(original_files) < set(table.read([FEB]).inputFiles())


def test_batch_append_is_idempotent_across_writers(spark, tmp_path, table, rows):
    table.append(rows((3, JAN, "x")), Batch("feed", 4))
    for batch in (
        Batch("feed", 4),
        Batch("feed", 3),
        Batch("feed", 5),
        Batch("other feed", 0),
    ):
        StoredTable(spark, str(tmp_path)).append(rows((3, JAN, "x")), batch)
    assert table.read([JAN]).filter("id = 3").count() == 3


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    table.append(rows((3, JAN, "x")))
    original_rows = collect_sorted_rows(table.read())
    february_files = table.read([FEB]).inputFiles()
    table.compact([JAN, FEB], max_writes=1)
    assert collect_sorted_rows(table.read()) == original_rows
    assert (
        len(table.read([JAN]).inputFiles()) == 1
        and table.read([FEB]).inputFiles() == february_files
    )


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = table.read().withColumn(
        "value", when(col("id") == 2, raise_error("boom")).otherwise("z")
    )
    with pytest.raises(PySparkException, match="boom"):
        table.overwrite(failing_df, Batch("feed"))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS and not table.has_batch(
        Batch("feed")
    )


def test_overwrite_preserves_reader_snapshot_and_lists_superseded_folders(table, rows):
    snapshot_df = table.read()
    assert table.superseded_folders() == []
    table.overwrite(rows())
    assert (
        collect_sorted_rows(table.read()) == []
        and collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    )
    assert any(
        folder in snapshot_df.inputFiles()[0] for folder in table.superseded_folders()
    )


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="don't fit"):
        table.append(rows((3, JAN, "x")).drop("value"))


def test_reading_an_unwritten_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "nothing")).read()


def test_temporary_steps_deletes_only_files_materialized_in_context(spark):
    def materialize_and_get_file():
        return Path(materialize(spark.range(5)).inputFiles()[0].removeprefix("file:"))

    existing_file = materialize_and_get_file()
    with temporary_steps(spark):
        temp_file = materialize_and_get_file()
        assert temp_file.exists()
    assert existing_file.exists() and not temp_file.parent.exists()


def test_writer_expires_only_its_own_superseded_folders(spark, tmp_path, table, rows):
    writer = StoredTable(spark, str(tmp_path))
    writer.append(rows((7, FEB, "stays")))
    for value in "vwxy":
        snapshot_df = writer.read([JAN])
        writer.replace([JAN], rows((1, JAN, value)))
        writer.expire(keep_versions=2)
    assert collect_sorted_rows(snapshot_df) == [(1, JAN, "x")]
    assert sorted(
        row.value for row in spark.read.parquet(f"{tmp_path}/data").collect()
    ) == [*"abc", "stays", *"xy"]


def test_fact_compaction_preserves_aggregates_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    def create_counts_df(*keys):
        return create_small_df(
            spark, [(key, 1) for key in keys], "key LONG, count LONG"
        )

    monkeypatch.setattr(facts, "WRITES_PER_COMPACTION", 2)
    other_range_key = -facts.IDS_PER_RANGE
    fact_table = facts.FactTable(
        spark,
        str(tmp_path),
        "key",
        lambda df: df.groupBy("key").agg(F.sum("count").alias("count")),
    )
    fact_table.start_from(create_counts_df(*range(100), other_range_key))
    large_base_files, small_base_files = (
        set(fact_table.about(create_counts_df(key)).inputFiles())
        for key in (0, other_range_key)
    )
    for _ in range(3):
        fact_table.add(create_counts_df(0, 500, other_range_key))
    assert dict(fact_table.read().collect()) == dict.fromkeys(range(100), 1) | {
        0: 4,
        500: 3,
        other_range_key: 4,
    }
    assert collect_sorted_rows(
        fact_table.about(create_counts_df(0, other_range_key))
    ) == [(other_range_key, 4), (0, 1), (0, 3)]
    assert large_base_files < set(
        fact_table.read().inputFiles()
    ) and small_base_files.isdisjoint(fact_table.read().inputFiles())


@pytest.fixture
def workbook(spark, tmp_path):
    cells = [
        ("s", d, header, value)
        for d in (D1, D2, D3)
        for header, value in (("a", float(d.day)), ("b", 9.0))
    ]
    cells.append(("other", D1, "a", 5.0))
    return Workbook.starting_from(
        create_small_df(spark, cells, SCHEMAS["report_cell"]), str(tmp_path)
    )


def build_result_cells(spark, *values):
    return unpivot_to_cells(
        create_small_df(spark, values, "day DATE, a BIGINT, c BIGINT"), "day"
    )


def test_upsert_matches_by_day_and_header_and_is_idempotent(spark, workbook):
    for _ in range(2):
        summary = workbook.upsert(
            "s", build_result_cells(spark, (D4, 7, 5), (D1, 150, 5), (D3, None, 5))
        )
        assert summary == UpsertSummary(days=3, first_day=D1, skipped_headers=1)
        assert workbook.sheet("s").collect() == [
            (D1, 150, 9),
            (D2, 2, 9),
            (D3, 0, 9),
            (D4, 7, None),
        ]
        assert workbook.sheet("other").collect() == [(D1, 5)]
        assert collect_sorted_rows(workbook.skipped_headers()) == [("s", "c")]


def test_empty_upsert_writes_nothing(spark, workbook):
    original_files = workbook.all_cells().inputFiles()
    assert workbook.upsert("s", build_result_cells(spark)) == UpsertSummary()
    assert workbook.all_cells().inputFiles() == original_files


def test_upsert_to_new_sheet_requires_headers(spark, workbook):
    with pytest.raises(UnknownSheet):
        workbook.upsert("new", build_result_cells(spark, (D1, 1, 2)))
    workbook.upsert("new", build_result_cells(spark, (D1, 1, 2)), new_headers=["c"])
    assert workbook.sheet("new").collect() == [(D1, 2)]


def test_existing_workbook_is_not_reinitialized(spark, tmp_path, workbook):
    reopened = Workbook.starting_from(
        create_small_df(spark, [], SCHEMAS["report_cell"]), str(tmp_path)
    )
    assert (
        collect_sorted_rows(reopened.all_cells())
        == collect_sorted_rows(workbook.all_cells())
        != []
    )
