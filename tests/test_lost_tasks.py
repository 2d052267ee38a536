"""Check that retrying failed tasks neither loses data nor duplicates rows or side effects."""

import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.operators.facts import with_dense_ids
from chargelens.operators.joins import lookup_join
from chargelens.plans.inputs import DataFolder, load_markup_anomalies
from chargelens.reports.drafts import CallLimits, with_drafts
from chargelens.reports.memos import write_memos
from chargelens.reports.narratives import with_template_narrative
from chargelens.scope import ALL_STATES
from chargelens.sources import extracts
from chargelens.storage.files import locate_in_task
from chargelens.streaming.ingest import LineIngest
from chargelens.warehouse.load import summarize_snapshot, load_release
from chargelens.warehouse.store import Warehouse
from tests.builders import make_archive, write_stream_input, make_raw_line, table
from tests.comparing import assert_same_rows


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost on purpose.")

    return rows.mapInArrow(yield_then_fail, rows.schema)


def test_warehouse_load_is_unaffected_by_retries(spark, data_dir):
    raw_df = DataFolder(spark, data_dir).raw_lines
    retried, baseline = (
        summarize_snapshot(
            load_release(source_df, Warehouse.in_scratch(spark), ALL_STATES)
        ).collect()
        for source_df in (fail_first_task_attempt(raw_df), raw_df)
    )
    assert_same_rows(retried, baseline)


def test_salted_join_preserves_duplicate_rows(spark, nothing_is_small):
    skewed_df = spark.range(0, 900, numPartitions=6).select(
        F.least("id", F.lit(300)).alias("key")
    )
    lookup_df = table(spark, [(300, "hot"), (7, "rare")], "key long, name string")
    joined_df = lookup_join(fail_first_task_attempt(skewed_df), lookup_df, ["key"])
    assert dict(joined_df.groupBy("name").count().collect()) == {"hot": 600, "rare": 1}


def test_dense_ids_are_contiguous_for_duplicate_rows(spark):
    df = spark.range(0, 900, numPartitions=6).select((F.col("id") % 3).alias("value"))
    numbered_df = with_dense_ids(fail_first_task_attempt(df), "id")
    assert sorted(numbered_df.collect()) == [(i + 1, i // 300) for i in range(900)]


def test_each_memo_is_written_once(spark, data_dir, tmp_path):
    memos_df = write_memos(
        load_markup_anomalies(DataFolder(spark, data_dir)),
        tmp_path,
        None,
        narrate=lambda anomalies_df: fail_first_task_attempt(
            with_template_narrative(anomalies_df)
        ),
    )
    file_contents = {
        path.name: path.read_text("latin-1") for path in tmp_path.iterdir()
    }
    assert len(file_contents) == 10
    assert file_contents == dict(memos_df.select("file_name", "memo_text").collect())


def test_stream_appends_each_line_exactly_once(spark, tmp_path):
    write_stream_input(
        tmp_path / "feed",
        [make_raw_line(npi="1"), make_raw_line(npi="1"), make_raw_line(npi=" ")],
    )
    job = LineIngest(spark, tmp_path / "job")
    job.catch_up(fail_first_task_attempt(job.read_feed(str(tmp_path / "feed"))))
    assert job.clean().select(c.NPI).collect() == [("1",), ("1",)]
    assert job.quarantine().count() == 1


def test_saved_drafts_are_not_requested_again(spark, tmp_path):
    # Fake model that records each call in a file.
    def fake_model(request: str) -> str:
        (tmp_path / f"call-{uuid.uuid4().hex}").write_text(
            f"{TaskContext.get().partitionId()} {time.time()}"
        )
        return f"On {request}."

    fake_model.name = "made-up"
    limits = CallLimits(per_second=20, concurrent=2)
    for _ in range(2):
        drafts_df = with_drafts(
            spark.range(12),
            F.col("id").cast("string"),
            fake_model,
            limits,
            tmp_path / "drafts",
        )
        texts_df = fail_first_task_attempt(drafts_df.select("id", "draft.text"))
        assert dict(texts_df.collect()) == {i: f"On {i}." for i in range(12)}
    calls = [path.read_text().split() for path in tmp_path.glob("call-*")]
    times = [float(timestamp) for _, timestamp in calls]
    assert (
        len(calls) == 12
        and len({partition_id for partition_id, _ in calls}) == 2
        and max(times) - min(times) > 0.45
    )


@pytest.mark.parametrize("failing", ["read", "write"])
def test_transient_io_error_is_retried_and_not_treated_as_corruption(
    spark, tmp_path, monkeypatch, failing
):
    class FlakyProxy:
        """Proxy for a file system or open file that injects an I/O error on a task's first attempt."""

        def __init__(self, inner):
            self.inner = inner

        def __getattr__(self, name: str):
            if (
                name in (f"{failing}into", failing)
                and TaskContext.get().attemptNumber() == 0
            ):
                raise OSError("The connection was reset.")
            attr = getattr(self.inner, name)
            return (
                (lambda path: FlakyProxy(attr(path)))
                if name.startswith("open_")
                else attr
            )

    def locate_flaky_filesystem(path: str) -> tuple:
        fs, fs_path = locate_in_task(path)
        return FlakyProxy(fs), fs_path

    monkeypatch.setattr(extracts, "locate_in_task", locate_flaky_filesystem)
    csv_bytes = (
        b"rndrg_npi,hcpcs_cd,rndrg_prvdr_zip5,rndrg_prvdr_state_abrvtn\n01,A,00501,FL\n"
    )
    (tmp_path / "release.zip").write_bytes(make_archive({"lines.csv": csv_bytes}))
    assert extracts.read_extracts(spark, str(tmp_path)).select(c.NPI).collect() == [
        ("01",)
    ]
