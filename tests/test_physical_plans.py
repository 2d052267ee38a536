"""Tests for the scoring jobs' physical plans and for scratch storage of intermediate tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from chargelens import columns as c
from chargelens.errors import ChargeLensError
from chargelens.plans import extracts, health, scoring, targeting
from chargelens.plans.index import discover_jobs
from chargelens.plans.inputs import DataFolder
from chargelens.storage import files, scratch
from chargelens.storage.scratch import estimate_source_bytes
from chargelens.warehouse.views import register_views, summarize_views
from tests.recording import recording


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job) -> str:
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_uses_no_shuffle_or_python_udf(plan_of):
    assert not re.search("Exchange|Python|Arrow", plan_of(extracts.standardize_lines))


def test_upcoding_score_pushes_down_visit_filter_and_prunes_columns(plan_of):
    plan = plan_of(scoring.em_upcoding_anomalies)
    assert re.search(
        r"PushedFilters: .*In\(hcpcs_cd, \[99211,99212,99213,99214,99215\]\)", plan
    )
    assert (
        "ReadSchema: struct<rndrg_npi:string,hcpcs_cd:string,tot_srvcs:double>" in plan
    )


def test_markup_score_uses_no_window_and_prunes_scans(plan_of):
    plan = plan_of(scoring.billing_elasticity_anomalies)
    assert not re.search("Window|Python|Cartesian|NestedLoop", plan)
    assert f"GreaterThan({c.ALLOWED},0.0)" in plan
    assert c.PAYMENT not in plan and c.CREDENTIAL not in plan


def test_providers_are_shuffled_above_broadcast_threshold(plan_of, nothing_is_small):
    plan = plan_of(scoring.billing_elasticity_anomalies)
    broadcast_keys = re.findall(
        r"\) BroadcastHashJoin\nLeft keys \[\d\]: \[(\w+)", plan
    )
    assert set(broadcast_keys) == {"_slot"}
    assert c.PAYMENT not in plan


def test_facts_are_filtered_before_shuffle_for_provider_join(
    spark, data_dir, configure, capsys
):
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        estimate_source_bytes(DataFolder(spark, data_dir).providers) - 1,
    )
    scoring.billing_elasticity_anomalies(spark, data_dir).explain()
    _, below_first_shuffle = capsys.readouterr().out.split(
        f"Exchange hashpartitioning({c.NPI}", 1
    )
    assert re.search(r"BroadcastHashJoin \[hcpcs_cd.* > _limit", below_first_shuffle)


def test_top_n_per_state_applies_window_group_limit_before_shuffle(plan_of):
    plan = plan_of(targeting.top_anomalies_by_state)
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .* Partial", plan)


@pytest.mark.parametrize(
    "job, most",
    [(health.diagnostics_report, 5), (scoring.billing_elasticity_anomalies, 3)],
)
def test_large_fact_table_scan_count_is_bounded(spark, data_dir, configure, job, most):
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        estimate_source_bytes(DataFolder(spark, data_dir).providers) - 1,
    )
    with recording(spark) as metrics:
        job(spark, data_dir).collect()
    assert 0 < metrics.scans_of("stored_facts") <= most


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_registering_views_triggers_no_spark_jobs(
    spark, data_dir, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    with recording(spark) as metrics:
        register_views(DataFolder(spark, data_dir).stored)
    assert metrics.jobs == 0


def test_querying_all_views_detects_hot_keys_once(spark, data_dir, nothing_is_small):
    stored_tables = DataFolder(spark, data_dir).stored
    register_views(stored_tables)
    with recording(spark) as metrics:
        summarize_views(stored_tables).collect()
    # Hot key detection, upcoding and markup need one scan each; variance needs two.
    assert 0 < metrics.scans_of("stored_facts") <= 5


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "anything"
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3))
    saved_df = scratch.keep(spark.range(3), tmp_path / "kept")
    paths = [df.inputFiles()[0] for df in (scratch_df, saved_df)]
    scratch.release(scratch_df, saved_df)
    assert [files.exists(spark, path) for path in paths] == [False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ChargeLensError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in discover_jobs() if f"| `{name}` |" not in jobs_doc] == []
