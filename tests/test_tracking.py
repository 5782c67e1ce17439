"""Tests for tracking runs: failure handling, notifications, crash recovery and the CLI."""

import json
import time
from dataclasses import dataclass
from threading import Thread
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import udf

from growthledger.cli import WEBHOOK_VARIABLE, main
from growthledger.plans.jobs import PointSpendJob, PointUsageJob
from growthledger.plans.tracking import JOB_TYPES, TrackingRun
from growthledger.sources.tables import Tables
from growthledger.storage.table import StoredTable
from growthledger.storage.workbook import Workbook
from tests.awkward import write_tables
from tests.support import (
    at,
    day,
    create_embedded_database,
    collect_sorted_rows,
    create_tables,
)

MARCH_1 = day("2024-03-01")
MARCH_20 = day("2024-03-20")

SOURCE_ROWS = {
    "tracking_job": [
        ("month", 1, "point_spend", "points", "2024-03-01", "2024-03-31", None),
        ("broken", 2, "basket_size", "points", "2024-03-01", "2024-03-31", None),
        # This job's lookback window covers only one grant, so it writes a different value to the same cell.
        ("recent", 3, "point_spend", "points", "2024-03-20", "2024-03-31", None),
    ],
    "point_grant": [
        (1, 11, at("2024-03-01"), 1, 500),
        (2, 11, at("2024-03-19"), 1, 500),
    ],
    "point_used_history": [
        (1, 100, at("2024-03-01")),
        (1, 20, at("2024-03-20")),
        (2, 3, at("2024-03-20")),
    ],
    "report_cell": [
        ("points", MARCH_1, "used_amount", 1.0),
        ("points", MARCH_1, "goal", 9.0),
    ],
}
FINAL_SHEET = [(MARCH_1, 9.0, 100.0), (MARCH_20, None, 3.0)]
EXPECTED_OUTCOMES = [
    ("broken", "failed", "unknown_type", 0, None),
    ("month", "done", None, 2, MARCH_1),
    ("recent", "done", None, 1, MARCH_20),
]


class SimulatedCrash(BaseException):
    """Simulates the process being killed."""


@pytest.fixture
def new_run(spark, tmp_path):
    def create_run(**options):
        tables = create_tables(spark, **SOURCE_ROWS)
        workbook = Workbook.starting_from(tables["report_cell"], f"{tmp_path}/workbook")
        return TrackingRun(
            tables, workbook, StoredTable(spark, f"{tmp_path}/log"), **options
        )

    return create_run


def test_run_continues_and_notifies_after_job_failure(new_run):
    messages = []
    run = new_run(notify=messages.append)
    run.run()
    assert collect_sorted_rows(run.outcomes()) == EXPECTED_OUTCOMES
    assert run.workbook.sheet("points").collect() == FINAL_SHEET
    assert (
        len(messages) == 2
        and "started" in messages[0]
        and "broken failed with unknown_type" in messages[1]
    )
    log_entries = run.run_log.read().orderBy("started_at").collect()
    assert [entry.outcome for entry in log_entries] == [
        "started",
        "done",
        "failed",
        "done",
    ]
    assert all(entry.elapsed_seconds > 0 for entry in log_entries[1:])


@pytest.mark.parametrize("entries_logged", [1, 2, 3])
def test_run_recovers_from_crash_between_write_and_log_append(
    new_run, monkeypatch, entries_logged
):
    crashed_run = new_run()
    original_append = crashed_run.run_log.append
    allowed_appends = iter(range(entries_logged))

    def append_or_crash(*args):
        if next(allowed_appends, None) is None:
            raise SimulatedCrash
        original_append(*args)

    monkeypatch.setattr(crashed_run.run_log, "append", append_or_crash)
    with pytest.raises(SimulatedCrash):
        crashed_run.run()
    resumed_run = new_run()
    assert len(resumed_run.pending_jobs()) == 4 - entries_logged
    resumed_run.run()
    assert collect_sorted_rows(resumed_run.outcomes()) == EXPECTED_OUTCOMES
    assert resumed_run.workbook.sheet("points").collect() == FINAL_SHEET


def test_rerunning_completed_run_is_noop(new_run):
    new_run().run()
    rerun = new_run(notify=pytest.fail)
    files = rerun.workbook.all_cells().inputFiles()
    rerun.run()
    assert (
        rerun.workbook.all_cells().inputFiles() == files
        and collect_sorted_rows(rerun.outcomes()) == EXPECTED_OUTCOMES
    )


def test_overrides_apply_per_job_and_run_tolerates_override_and_notifier_errors(
    new_run,
):
    def failing_notifier(message):
        raise ConnectionError(message)

    run = new_run(
        notify=failing_notifier,
        overrides={"month": {"no_such_setting": 1}, "recent": {"lookback_days": 30}},
    )
    run.run()
    assert [row[2] for row in collect_sorted_rows(run.outcomes())] == [
        "unknown_type",
        "TypeError",
        None,
    ]
    assert run.workbook.sheet("points").collect() == [
        (MARCH_1, 9.0, 1.0),
        (MARCH_20, None, 23.0),
    ]


def test_run_supports_custom_job_types(new_run):
    run = new_run(job_types=JOB_TYPES | {"basket_size": PointUsageJob})
    run.run()
    assert collect_sorted_rows(run.outcomes())[0] == (
        "broken",
        "done",
        None,
        2,
        MARCH_1,
    )
    assert collect_sorted_rows(run.workbook.skipped_headers()) == [
        ("points", "use_rate")
    ]


def test_cli_track_preview_sheet_query_and_list_commands(
    spark, tmp_path, capsys, monkeypatch
):
    # The webhook URL is fake and urlopen is mocked, so no request is sent.
    monkeypatch.setenv(WEBHOOK_VARIABLE, "https://chat.invalid/hook")
    monkeypatch.setattr("urllib.request.urlopen", mock_urlopen := Mock())
    data_dir = write_tables(tmp_path, SOURCE_ROWS)
    store_dir = f"{tmp_path}/store"
    overrides_path = tmp_path / "jobs.json"
    overrides_path.write_text('{"recent": {"lookback_days": 30}}')
    assert (
        main(
            [
                "track",
                "--data",
                data_dir,
                "--store",
                store_dir,
                "--run",
                "monday",
                "--overrides",
                str(overrides_path),
            ]
        )
        == 1
    )
    assert "unknown_type" in capsys.readouterr().out
    assert (
        mock_urlopen.call_count == 2
        and "broken failed" in json.loads(mock_urlopen.call_args.args[0].data)["text"]
    )

    assert (
        main(
            [
                "preview",
                "--data",
                data_dir,
                "--store",
                store_dir,
                "--output",
                f"{tmp_path}/changes",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/changes")) == [
        ("points", MARCH_20, "used_amount", 23.0, 3.0)
    ]

    assert (
        main(
            [
                "sheet",
                "points",
                "--store",
                store_dir,
                "--output",
                f"{tmp_path}/csv",
                "--format",
                "csv",
            ]
        )
        == 0
    )
    (csv_path,) = (tmp_path / "csv").glob("*.csv")
    assert csv_path.read_text().split() == [
        "report_day,goal,used_amount",
        "2024-03-01,9.0,100.0",
        "2024-03-20,,23.0",
    ]

    query_args = ["query", "point_spend", "--data", data_dir]
    assert (
        main(
            [
                *query_args,
                "--days",
                "2024-03-02:2024-03-31",
                "--output",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (MARCH_20, 23)
    ]
    with pytest.raises(SystemExit, match="point_spend takes no --as-of"):
        main([*query_args, "--as-of", "2024-03-31"])

    assert main(["list"]) == 0
    assert "Campaign points spent per day." in capsys.readouterr().out


def test_run_snapshots_source_tables_from_database(spark, tmp_path):
    url = create_embedded_database(
        spark, spends=create_tables(spark, **SOURCE_ROWS)["point_used_history"]
    )
    db_config_path = tmp_path / "shop.json"
    db_config_path.write_text(
        json.dumps(
            {"url": url, "queries": {"point_used_history": "SELECT * FROM spends"}}
        )
    )
    data_dir = write_tables(tmp_path, SOURCE_ROWS | {"point_used_history": []})
    store_dir = f"{tmp_path}/store"
    main(
        [
            "track",
            "--data",
            data_dir,
            "--store",
            store_dir,
            "--database",
            str(db_config_path),
            "--land",
        ]
    )
    assert (
        Workbook(spark, f"{store_dir}/workbook").sheet("points").collect()
        == FINAL_SHEET
    )
    assert (
        StoredTable(spark, f"{store_dir}/snapshot/point_used_history").read().count()
        == 3
    )


def test_cancelled_job_is_retried_without_overwriting_later_job_output(
    spark, new_run, tmp_path
):
    started_marker = tmp_path / "running"

    def block_task(_):
        started_marker.touch()
        time.sleep(60)

    def cancel_when_started():
        while not started_marker.exists():
            time.sleep(0.05)
        spark.sparkContext.cancelAllJobs()

    @dataclass(frozen=True)
    class SelfCancellingJob(PointSpendJob):
        def cells(self, tables):
            if self.days.start != MARCH_1:
                return super().cells(tables)
            blocking_df = (
                super().cells(tables).filter(udf(block_task, "boolean")("cell_value"))
            )
            Thread(target=cancel_when_started, daemon=True).start()
            return blocking_df

    interrupted_run = new_run(job_types={"point_spend": SelfCancellingJob})
    interrupted_run.run()
    assert interrupted_run.workbook.sheet("points").collect() == [
        (MARCH_1, 9.0, 1.0),
        (MARCH_20, None, 3.0),
    ]
    resumed_run = new_run()
    assert [job.job_name for _, job in resumed_run.pending_jobs()] == ["month"]
    resumed_run.run()
    assert collect_sorted_rows(resumed_run.outcomes()) == EXPECTED_OUTCOMES
    assert resumed_run.workbook.sheet("points").collect() == FINAL_SHEET


@pytest.mark.parametrize("faulty_source", ["unheard of", "empty folder"])
def test_jobs_read_configured_sources_and_failures_are_isolated(
    spark, tmp_path, new_run, faulty_source
):
    other_tables = create_tables(
        spark, **SOURCE_ROWS | {"point_used_history": [(2, 77, at("2024-03-20"))]}
    )
    sources = {
        "other": other_tables,
        "empty folder": Tables.parquet(spark, str(tmp_path)),
    }
    run = new_run(
        sources=sources,
        overrides={"month": {"source": faulty_source}, "recent": {"source": "other"}},
    )
    run.run()
    log_entries = collect_sorted_rows(
        run.run_log.read().select("job_name", "source", "outcome").dropna()
    )
    assert log_entries == [
        ("month", faulty_source, "failed"),
        ("recent", "other", "done"),
    ]
    assert run.workbook.sheet("points").collect() == [
        (MARCH_1, 9.0, 1.0),
        (MARCH_20, None, 77.0),
    ]


def test_point_job_keeps_spend_output_when_usage_step_fails(new_run):
    overrides = {
        "month": {"usage_start_date": "2024-02-01", "usage_end_date": "2024-03-01"},
        "recent": {"usage_start_date": "soon"},
    }
    run = new_run(overrides=overrides)
    run.workbook.add_headers("points", ["use_rate"])
    run.run()
    assert collect_sorted_rows(run.outcomes())[1:] == [
        EXPECTED_OUTCOMES[1],
        ("recent", "failed", "bad_date", 1, MARCH_20),
    ]
    assert run.workbook.sheet("points").collect() == [
        (MARCH_1, 9.0, 120 / 500, 100.0),
        (MARCH_20, None, None, 3.0),
    ]


def by_size(row):
    return "used_amount" if row["benefit"] > 100 else None


def test_cli_supports_named_sources_and_python_classifiers(spark, tmp_path):
    (tmp_path / "brand").mkdir()
    issued_rows = [
        (i, 1, 1, "USED", benefit, 0, None, at("2024-03-01"))
        for i, benefit in enumerate([50, 700])
    ]
    brand_rows = {
        "coupon": [(1, "any", 1)],
        "issued_coupon": issued_rows,
        "coupon_issued_history": [(0, "AUTO"), (1, "AUTO")],
    }
    job_row = ("spend", 1, "used_amount", "points", "2024-03-01", "2024-03-31", None)
    data_dir = write_tables(
        tmp_path,
        SOURCE_ROWS
        | {"tracking_job": [job_row], "tracked_coupon": [("spend", 1, None)]},
    )
    configs = {
        "sources": {"brand": {"data": write_tables(tmp_path / "brand", brand_rows)}},
        "overrides": {
            "spend": {
                "source": "brand",
                "classifier": {"function": f"{__name__}:by_size"},
            }
        },
    }
    for name, config in configs.items():
        (tmp_path / name).write_text(json.dumps(config))
    store_dir = f"{tmp_path}/store"
    assert (
        main(
            [
                "track",
                "--data",
                data_dir,
                "--store",
                store_dir,
                *(f"--{name}={tmp_path / name}" for name in configs),
            ]
        )
        == 0
    )
    assert Workbook(spark, f"{store_dir}/workbook").sheet("points").collect() == [
        (MARCH_1, 9.0, 700.0)
    ]
