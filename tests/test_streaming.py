"""Test streaming jobs with restarts, replayed batches and late or out-of-order data."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.schema import BENCHMARKS, TABLE_SCHEMAS
from chargelens.storage.scratch import estimate_source_bytes
from chargelens.streaming.ingest import LineIngest, ResendFilter
from chargelens.streaming.job import StreamJob
from chargelens.streaming.keyed_table import KeyedTable
from chargelens.streaming.monitors import DailyIntake, MarkupAlerts, UpcodingMonitor
from chargelens.streaming.tables import LatestLines, ProviderRegistry, RunningBenchmarks
from tests.builders import write_stream_input, make_provider_table, make_raw_line, table
from tests.comparing import assert_same_rows
from tests.recording import recording


def march_datetime(day: int) -> datetime:
    return datetime(2025, 3, day)


@pytest.fixture
def feed(tmp_path):
    """Return a helper that writes input lines and runs a job until all available data is processed."""

    def run(job: StreamJob, *lines: dict) -> None:
        write_stream_input(tmp_path / "inbox", lines)
        job.catch_up(job.read_feed(str(tmp_path / "inbox")))

    return run


def delete_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commits to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(job.folder).glob("progress/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_replayed_batch_is_not_ingested_twice(spark, feed, tmp_path):
    job = LineIngest(spark, tmp_path / "job")
    feed(
        job, make_raw_line(), make_raw_line(), make_raw_line(npi=" ", services="1,000")
    )
    delete_last_commit(job)
    feed(job, make_raw_line(state="zz", services="$5", received_at=march_datetime(9)))
    assert sorted(job.daily_outcomes().collect()) == [
        (date(2025, 3, 3), "accepted", 2, 40),
        (date(2025, 3, 3), "rejected", 1, 1000),
        (date(2025, 3, 9), "accepted", 1, 0),
    ]
    assert job.quarantine().select("rndrng_npi", "reasons").collect() == [
        (" ", ["missing_npi"])
    ]


def test_deliveries_are_deduplicated_across_restarts(spark, feed, tmp_path):
    job = ResendFilter(spark, tmp_path / "job")
    feed(job, *[make_raw_line()] * 50)
    delete_last_commit(job)
    distinct_lines = [
        make_raw_line(state="fl"),
        make_raw_line(state="FL "),
        make_raw_line(first_name=""),
        make_raw_line(first_name="null"),
        make_raw_line(credential=""),
        make_raw_line(published_at=None),
        make_raw_line(published_at=march_datetime(3) + timedelta(microseconds=1)),
    ]
    feed(
        job,
        make_raw_line(received_at=datetime(2030, 1, 1)),
        *distinct_lines,
        *distinct_lines,
    )
    assert job.deliveries().count() == 1 + len(distinct_lines)


def test_late_older_version_does_not_overwrite_newer_version(spark, feed, tmp_path):
    job = LatestLines(spark, tmp_path / "job")
    feed(
        job,
        make_raw_line(place=None, published_at=march_datetime(5), services=None),
        make_raw_line(services="1"),
    )
    delete_last_commit(job)
    feed(
        job,
        make_raw_line(
            place="",
            published_at=march_datetime(4),
            received_at=march_datetime(30),
            services="2",
        ),
        make_raw_line(published_at=march_datetime(4), services="3"),
    )
    latest = job.table.read().select(c.PLACE, c.SERVICES, "rows_seen")
    assert_same_rows(latest.collect(), [(None, None, 2), ("O", 3.0, 2)])


def test_benchmarks_are_updated_after_each_batch(spark, feed, tmp_path):
    job = RunningBenchmarks(spark, tmp_path / "job")
    output_columns = (c.BASELINE, c.PEER_PAYMENT, c.PEER_COUNT)
    feed(
        job,
        make_raw_line(submitted="100", allowed="10", payment=None),
        make_raw_line(allowed="0"),
    )
    assert job.table.read().select(*output_columns).collect() == [(10, None, 1)]
    feed(job, make_raw_line(submitted="100", allowed="100"))
    assert job.table.read().select(*output_columns).collect() == [(5.5, 80, 2)]


def test_provider_is_registered_from_earliest_line(spark, feed, tmp_path):
    job = ProviderRegistry(
        spark, tmp_path / "job", make_provider_table(spark, {"stored": None})
    )
    feed(
        job,
        make_raw_line(npi="stored"),
        make_raw_line(npi="new", received_at=march_datetime(9)),
    )
    feed(job, make_raw_line(npi="new", specialty=None, received_at=march_datetime(4)))
    dimension = job.table.read().select(c.NPI, c.SPECIALTY, "first_seen_day")
    assert sorted(dimension.collect()) == [
        ("new", None, date(2025, 3, 4)),
        ("stored", None, None),
    ]


def test_alerts_use_dimension_specialty_for_known_providers(spark, feed, tmp_path):
    providers = make_provider_table(spark, {"heart": "Heart", "none": None})
    benchmark = {
        c.SPECIALTY: "Heart",
        c.CODE: "99213",
        c.BASELINE: 1.0,
        c.PEER_COUNT: 10,
    }
    job = MarkupAlerts(
        spark,
        tmp_path / "job",
        providers,
        table(spark, [benchmark], TABLE_SCHEMAS[BENCHMARKS]),
    )
    feed(
        job,
        make_raw_line(npi="heart", specialty="Skin"),
        make_raw_line(npi="none"),
        make_raw_line(npi="new"),
    )
    delete_last_commit(job)
    feed(
        job,
        make_raw_line(npi="new"),
        make_raw_line(npi="on the limit", submitted="120"),
    )
    assert sorted(row[c.NPI] for row in job.alerts().collect()) == [
        "heart",
        "new",
        "new",
    ]


def test_late_row_can_retract_upcoding_flag(spark, feed, tmp_path):
    job = UpcodingMonitor(spark, tmp_path / "job")
    upcoded_fields = {
        "code": "99215",
        "services": "50",
        "received_at": march_datetime(5),
    }
    feed(
        job,
        make_raw_line(npi="undone", **upcoded_fields),
        make_raw_line(npi="recovered", **upcoded_fields),
    )
    assert job.watch_list().where("still_flagged").count() == 2
    feed(
        job,
        make_raw_line(npi="undone", services="50", received_at=march_datetime(4)),
        make_raw_line(npi="recovered", services="50", received_at=march_datetime(6)),
    )
    assert job.watch_list().collect() == [
        ("recovered", date(2025, 3, 5), 50, 100, False)
    ]


@pytest.fixture
def many_providers(spark, configure) -> DataFrame:
    """Return a 5,000-row provider dimension and set the broadcast threshold just below its size."""
    providers = make_provider_table(spark, {f"{n:010d}": "Heart" for n in range(5000)})
    configure(
        "spark.sql.autoBroadcastJoinThreshold", estimate_source_bytes(providers) - 1
    )
    return providers


def markup_alerts(spark, folder: Path, providers: DataFrame) -> MarkupAlerts:
    benchmark = {
        c.SPECIALTY: "Heart",
        c.CODE: "99213",
        c.BASELINE: 1.0,
        c.PEER_COUNT: 10,
    }
    return MarkupAlerts(
        spark, folder, providers, table(spark, [benchmark], TABLE_SCHEMAS[BENCHMARKS])
    )


@pytest.mark.parametrize(
    "make_job",
    [
        markup_alerts,
        ProviderRegistry,
        lambda spark, folder, _: UpcodingMonitor(spark, folder),
    ],
    ids=["alerts", "providers", "upcoding"],
)
def test_small_batch_does_not_shuffle_history_or_dimension(
    spark, feed, tmp_path, many_providers, make_job
):
    job = make_job(spark, tmp_path / "job[1]", many_providers)
    feed(job, *(make_raw_line(npi=f"{n:010d}") for n in range(3000, 6000)))
    with recording(spark) as metrics:
        feed(
            job,
            make_raw_line(npi="0000004000"),
            make_raw_line(npi="0000005500"),
            make_raw_line(npi="new"),
        )
    assert metrics.jobs and metrics.shuffled_rows < 50


def test_provider_registry_does_not_use_state_store(
    spark, feed, tmp_path, many_providers
):
    job = ProviderRegistry(spark, tmp_path / "job", many_providers)
    feed(job, make_raw_line(), make_raw_line(npi="new"))
    delete_last_commit(job)
    feed(job, make_raw_line(npi="new", received_at=march_datetime(9)))
    assert job.registered().select(c.NPI, "first_seen_day").collect() == [
        ("new", date(2025, 3, 3))
    ]
    assert job.table.read().count() == 5001 and not list(tmp_path.rglob("state"))


def test_hot_provider_key_is_distributed_across_tasks(spark, feed, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job = markup_alerts(
        spark, tmp_path / "job[1]", make_provider_table(spark, {"0": "Heart"})
    )
    feed(
        job,
        *(
            make_raw_line(npi=str(n * bool(n % 3)), submitted=str(200 + n))
            for n in range(3000)
        ),
    )
    rows_per_task = [
        row["count"]
        for row in job.alerts().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 3000 and max(rows_per_task) < 750


def test_file_sink_read_uses_metadata_log_when_path_has_glob_characters(
    spark, feed, tmp_path
):
    job = LineIngest(spark, tmp_path / "job[1]")
    feed(job, make_raw_line())
    part_file = next((tmp_path / "job[1]/clean").glob("part-*"))
    part_file.with_name("part-of-a-failed-batch.parquet").write_bytes(
        part_file.read_bytes()
    )
    assert job.clean().count() == 1


def test_daily_intake_updates_past_days_regardless_of_time_zone(
    spark, configure, feed, tmp_path
):
    # Daylight saving time starts on March 9 in New York and must not shorten the computed delay.
    configure("spark.sql.session.timeZone", "America/New_York")
    job = DailyIntake(spark, tmp_path / "job")
    feed(
        job,
        make_raw_line(published_at=march_datetime(9), received_at=march_datetime(10)),
        make_raw_line(published_at=None, received_at=march_datetime(30), state=" "),
    )
    late_received_at = march_datetime(10) + timedelta(microseconds=1)
    feed(
        job,
        make_raw_line(
            published_at=march_datetime(9), received_at=late_received_at, zip=None
        ),
    )
    assert sorted(job.table.read().collect()) == [
        (date(2025, 3, 9), "FL", 2, 1, 1, 86400),
        (date(2025, 3, 30), "UNKNOWN", 1, 0, 1, 0),
    ]


def test_multi_file_table_is_replayed_in_place_in_multiple_batches(spark, tmp_path):
    for n in range(7):
        write_stream_input(tmp_path / "table", [make_raw_line(npi=str(n))])
    job = LineIngest(spark, tmp_path / "job")
    job.replay(str(tmp_path / "table"))
    assert job.clean().count() == 7
    assert len(list((tmp_path / "job/progress/clean/commits").glob("[0-9]*"))) == 3


def test_state_store_uses_rocksdb_without_changing_session_config(
    spark, feed, tmp_path
):
    original_conf = spark.conf.getAll
    feed(RunningBenchmarks(spark, tmp_path / "job"), make_raw_line())
    assert "RocksDB" in (tmp_path / "job/progress/benchmarks/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_keyed_table_compacts_layers_without_rewriting_large_base(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], max_layers=3)
    expected = {key: key for key in range(5000)}
    base_files = keyed_table.upsert(
        table(spark, expected.items(), "key int, value int")
    ).inputFiles()
    for batch in range(6):
        changes = {None: batch, batch: None, 9000 + batch % 2: batch}
        keyed_table.upsert(table(spark, changes.items(), "key int, value int"))
        expected |= changes
    assert dict(keyed_table.read().collect()) == expected
    assert (
        set(base_files) < set(keyed_table.read().inputFiles())
        and len(keyed_table.read().inputFiles()) <= 3
    )
