"""End-to-end CLI tests that run commands on a synthetic extract in the order an operator would."""

import re

import pytest

from chargelens import columns as c
from chargelens.cli import main
from chargelens.schema import FACTS
from chargelens.sources.tables import DOWNLOAD_SCHEMA, RAW_LINE_SCHEMA
from chargelens.warehouse.export import read_export
from chargelens.warehouse.store import Warehouse
from tests.builders import (
    make_archive,
    write_stream_input,
    make_raw_line,
    write_parquet,
)

EXTRACT = (
    b"Rndrng_NPI,Rndrng_Prvdr_Type,HCPCS_Cd,Rndrng_Prvdr_Zip5,Rndrng_Prvdr_State_Abrvtn,"
    b"Avg_Sbmtd_Chrg,Avg_Mdcr_Alowd_Amt\n"
    + b"01,Heart,99213,00501,FL,200,100\n" * 9
    + b"02,Heart,99213,30301,GA,350,100\n"
    + b"03,Heart,99213,27601,NC,900,100\n"
)


def test_end_to_end_from_archive_to_memos(spark, tmp_path, capsys):
    (tmp_path / "release.zip").write_bytes(make_archive({"lines.csv": EXTRACT}))

    def run(command: str, *arguments: str) -> int:
        return main([command, "--root", f"{tmp_path}/warehouses", *arguments])

    assert run("diagnose") == 2
    assert run("load", "--files", f"{tmp_path}/release.zip") == 0
    assert run("diagnose", "--states", "ga,fl") == 0
    assert "fact_provider_services" in capsys.readouterr().out

    assert (
        run(
            "report", "--reports", f"{tmp_path}/memos", "--run-time", "2026-01-02T09:30"
        )
        == 0
    )
    assert [path.name for path in (tmp_path / "memos").iterdir()] == [
        "FL-GA-2026-01-02-930AM-01.pdf"
    ]

    statement = "SELECT Rndrg_Npi FROM v_billing_elasticity_anomalies WHERE Rndrng_Prvdr_Type = 'Heart'"
    assert run("sql", statement, "--output", f"{tmp_path}/flagged") == 0
    assert spark.read.parquet(f"{tmp_path}/flagged").collect() == [("02",)]

    assert run("job", "memo_batch", "--output", f"{tmp_path}/batch") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/batch").first().memo_name.startswith("FL-GA-")
    )

    assert run("export", "--to", f"{tmp_path}/export") == 0
    assert read_export(spark, f"{tmp_path}/export", "FL").count() == 9

    write_stream_input(
        tmp_path / "feed",
        [make_raw_line(npi="01", submitted="400"), make_raw_line(npi="01")],
    )
    assert (
        run(
            "stream",
            "alerts",
            "--feed",
            f"{tmp_path}/feed",
            "--folder",
            f"{tmp_path}/job",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/job/alerts").select("markup").collect() == [
        (4.0,)
    ]

    assert run("reconcile") == run("unused", "--keep-versions", "1") == 0
    assert "/data/dim_benchmarks-" in capsys.readouterr().out

    mismatched_scope_args = (
        "--warehouse",
        f"{tmp_path}/warehouses/fl_ga",
        "--states",
        "all",
    )
    assert (
        run("load", "--files", f"{tmp_path}/release.zip", *mismatched_scope_args) == 2
    )


def test_load_states_creates_one_warehouse_per_state(spark, tmp_path):
    (tmp_path / "release.csv").write_bytes(
        EXTRACT + b"04,Heart,99213,27601,NC,$5,100\n"
    )
    assert (
        main(
            [
                "load-states",
                "--files",
                f"{tmp_path}/release.csv",
                "--root",
                f"{tmp_path}/all",
            ]
        )
        == 0
    )
    assert sorted(path.parent.name for path in tmp_path.glob("all/*/manifests")) == [
        "fl",
        "ga",
    ]


def test_load_downloads_then_merge_corrections(spark, tmp_path):
    files = [
        {"file_id": 1, "file_bytes": EXTRACT},
        {"file_id": 2, "file_bytes": make_archive({})},
    ]
    downloads_path = write_parquet(
        tmp_path / "downloads.parquet", files, DOWNLOAD_SCHEMA
    )
    warehouse_args = ("--warehouse", f"{tmp_path}/warehouse")
    assert (
        main(
            [
                "load-downloads",
                "--table",
                downloads_path,
                "--output",
                f"{tmp_path}/log",
                *warehouse_args,
            ]
        )
        == 0
    )
    log_df = spark.read.parquet(f"{tmp_path}/log").select("status", "facts")
    assert sorted(log_df.collect()) == [("loaded", 10), ("no_csv", 0)]

    write_stream_input(
        tmp_path / "corrections",
        [make_raw_line(npi="02", zip="30301", place=None, submitted="210")],
    )
    assert main(["merge", "--table", f"{tmp_path}/corrections", *warehouse_args]) == 0
    facts_df = Warehouse(spark, warehouse_args[1]).snapshot()[FACTS]
    assert sorted(facts_df.select(c.NPI, c.SUBMITTED).collect()) == [
        ("01", 200.0),
        ("02", 210.0),
    ]


def test_user_errors_log_one_line_and_return_exit_code_2(spark, tmp_path, caplog):
    def run_expecting_error(*arguments: str) -> str:
        assert main([*arguments, "--root", f"{tmp_path}/warehouses"]) == 2
        assert "\n" not in caplog.messages[-1]
        return caplog.messages[-1]

    write_stream_input(tmp_path / "release", [make_raw_line(services="$5")])
    load_args = ("load", "--table", f"{tmp_path}/release")
    assert "Path does not exist" in run_expecting_error(
        "load", "--table", f"{tmp_path}/mistyped"
    )
    assert "$5 (in tot_srvcs)" in run_expecting_error(*load_args, "--strict")
    assert main([*load_args, "--root", f"{tmp_path}/warehouses"]) == 0
    assert "no_such_column" in run_expecting_error(
        "sql", "SELECT no_such_column FROM dim_providers"
    )
    assert "service_lines_raw" in run_expecting_error("job", "standardize_lines")
    assert "takes no destination" in run_expecting_error(
        "job", "peer_stats", "--destination", f"{tmp_path}/kept"
    )
    assert "fk_provider (1 rows)" in run_expecting_error(
        "write", "dim_providers", "--delete-where", "true"
    )

    (tmp_path / "headers.csv").write_bytes(EXTRACT.splitlines()[0])
    empty_load_args = ("load", "--files", f"{tmp_path}/headers.csv")
    assert "no loadable line" in run_expecting_error(*empty_load_args)
    assert (
        main([*empty_load_args, "--allow-empty", "--root", f"{tmp_path}/warehouses"])
        == 0
    )
    assert (
        main(
            [
                "write",
                "dim_providers",
                "--delete-where",
                "true",
                "--root",
                f"{tmp_path}/warehouses",
            ]
        )
        == 0
    )


def test_job_persists_output_to_destination(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "job",
                "rejected_lines",
                "--data",
                data_dir,
                "--destination",
                f"{tmp_path}/kept",
            ]
        )
        == 0
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/kept")
    assert (
        quarantine_df.columns == [*RAW_LINE_SCHEMA.names, "reasons"]
        and len(quarantine_df.columns) == 20
    )
    assert quarantine_df.first().reasons


def test_runs_builtin_job_by_name(spark, data_dir, capsys):
    assert main(["job", "anomaly_summary", "--data", data_dir]) == 0
    assert len(re.findall(r"\|\d+/\d+ \[HIGH\]", capsys.readouterr().out)) == 50


@pytest.mark.parametrize(
    "arguments",
    [
        ["diagnose", "--warehouse", "a", "--states", "FL"],
        ["job", "peer_stats", "--data", "a", "--states", "FL"],
        ["load", "--files", "a", "--states", "FLA"],
    ],
)
def test_conflicting_or_malformed_options_are_rejected(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
