"""Tests for column profiling on tables that span multiple blocks and tasks."""

import pytest
from pyspark.sql import functions as F

from chargelens.errors import ChargeLensError
from chargelens.quality import profiling
from chargelens.quality.profiling import profile_text_columns
from chargelens.storage.scratch import materialize
from tests.builders import table
from tests.recording import recording


def test_peak_task_memory_stays_bounded_as_cardinality_grows(spark, configure):
    configure("spark.sql.shuffle.partitions", "1")
    peak_bytes = []
    for num_rows in (200_000, 2_000_000):
        raw_df = materialize(
            spark.range(num_rows, numPartitions=1).select(
                F.expr("md5(string(id)) AS claim")
            )
        )
        with recording(spark) as metrics:
            (profile,) = profile_text_columns(raw_df).collect()
        assert (profile.filled_rows, profile.distinct_values, profile.top_rows) == (
            num_rows,
            num_rows,
            1,
        )
        peak_bytes.append(metrics.peak_task_bytes)
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


@pytest.mark.parametrize("large_strings", ["false", "true"])
def test_counts_are_aggregated_across_blocks(
    spark, configure, monkeypatch, large_strings
):
    configure("spark.sql.execution.arrow.useLargeVarTypes", large_strings)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    monkeypatch.setattr(profiling, "_BLOCK_BYTES", 1)
    # The most frequent value overall is not the most frequent in any single block.
    blocks = [
        ["a", "a", "z", None],
        ["b", "b", " z", ""],
        ["c ", "c ", "z ", None],
        [" "],
    ]
    raw_df = table(
        spark,
        [(value, None) for block in blocks for value in block],
        "value string, rows string",
    )
    assert sorted(profile_text_columns(raw_df).collect()) == [
        ("rows", 13, 0, 0, 0, 0, None, None, 0),
        ("value", 2, 2, 9, 4, 4, 1, "z", 3),
    ]


def test_profiles_source_of_unknown_size(spark):
    raw_df = spark.createDataFrame(
        spark.sparkContext.parallelize([("a",), ("a ",)], 2), "x string"
    )
    assert profile_text_columns(raw_df).collect() == [("x", 0, 0, 2, 1, 1, 1, "a", 2)]


def test_rejects_table_without_text_columns(spark):
    with pytest.raises(ChargeLensError, match="no text column"):
        profile_text_columns(spark.range(1))
