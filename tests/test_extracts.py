"""Tests for reading extract files and catalogs. All inputs are synthetic, and some are deliberately corrupt."""

import json
from pathlib import Path

import pytest

from chargelens import columns as c
from chargelens.errors import UnusableSource
from chargelens.sources.catalog import (
    EXTRACT_TITLE,
    find_download,
    select_distributions,
)
from chargelens.sources.extracts import CSV_DIALECT, read_csv, read_extracts
from chargelens.sources.fetch import fetch_extract
from chargelens.storage.files import locate_in_task
from tests.builders import make_archive, table
from tests.comparing import assert_same_rows

LONG_HEADER = b"Rndrng_NPI,HCPCS_Cd,Rndrng_Prvdr_Zip5,Rndrng_Prvdr_State_Abrvtn\n"
SHORT_HEADER = b"\xef\xbb\xbfhcpcs_cd,extra,RNDRG_NPI,rndrg_prvdr_state_abrvtn,rndrg_prvdr_zip5\r\n"


def dataset(title, *distributions) -> dict:
    return {
        "title": title,
        "distribution": [
            {"format": fmt, "downloadURL": url} for fmt, url in distributions
        ],
    }


def catalogs(spark, *json_docs):
    return table(
        spark, list(enumerate(json_docs)), "catalog_id bigint, catalog_json string"
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    cells = [
        'say "a", then b',
        "ends in \\",
        '\\",',
        " padded ",
        "007",
        "#1",
        "😀" * 5000,
        "\t",
        None,
    ]
    rows = [(first, second, "end") for first in cells for second in cells]
    table(spark, rows, "a string, b string, c string").write.options(**CSV_DIALECT).csv(
        str(tmp_path / "csv")
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "csv")).collect(), rows)


def test_files_and_archives_with_different_schemas_are_unioned(spark, tmp_path):
    (tmp_path / "plain [1] 100%.zip").write_bytes(LONG_HEADER + b"01,A,00501,FL\n")
    (tmp_path / "packed.csv").write_bytes(
        make_archive(
            {
                "a.txt": b"",
                "b/LINES.CSV": SHORT_HEADER + b'B,"x,""y""\\",02,GA,9\r\n\r\nC\r\n',
            }
        )
    )
    lines_df = read_extracts(spark, tmp_path).select(*c.REQUIRED)
    assert_same_rows(
        lines_df.collect(),
        [("01", "A", "00501", "FL"), ("02", "B", "9", "GA"), (None, "C", None, None)],
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (make_archive({"a.txt": b""}), "holds no CSV"),
        (make_archive({"a.csv": LONG_HEADER})[:-25], "cannot be unpacked"),
        (
            b"rndrng_npi,hcpcs_cd\n1,A\n",
            "no header for rndrg_prvdr_zip5, rndrg_prvdr_state_abrvtn",
        ),
    ],
    ids=["no member", "cut off", "no key"],
)
def test_invalid_file_raises_unusable_source(spark, tmp_path, content, complaint):
    (tmp_path / "good.csv").write_bytes(LONG_HEADER)
    (tmp_path / "bad").write_bytes(content)
    with pytest.raises(UnusableSource, match=f"bad: .*{complaint}"):
        read_extracts(spark, str(tmp_path))


def test_first_valid_zip_distribution_is_preferred_over_csv(spark):
    datasets = [
        dataset(
            "best", ("CSV", "a"), ("ZIP", ""), (" ZIP", "x"), ("zip", "b"), ("ZIP", "c")
        ),
        dataset(
            "plain",
            ("PDF", "x"),
            (None, "x"),
            ("ZIP", None),
            ("csv", "d"),
            ("CSV", "e"),
        ),
        {"title": "repeated"},
        dataset("repeated", ("ZIP", "f")),
        dataset("Repeated ", ("ZIP", "g")),
        dataset(None, ("ZIP", "h")),
    ]
    selected_df = select_distributions(
        catalogs(spark, json.dumps({"dataset": datasets}), "{}")
    )
    assert_same_rows(
        selected_df.drop("catalog_id").collect(),
        [
            ("best", "ZIP", "b"),
            ("plain", "CSV", "d"),
            ("repeated", None, None),
            ("Repeated ", "ZIP", "g"),
        ],
    )


def test_catalog_must_be_a_single_valid_json_object(spark):
    valid = json.dumps({"dataset": [dataset(EXTRACT_TITLE, ("CSV", "a"))], "more": 1})
    invalid = [
        valid[:-1],
        valid[:-4],
        f"{valid} x",
        f"{valid}}}",
        f"{valid},{valid}",
        f"[{valid}]",
    ]
    invalid += [valid.replace('"', "'"), "null", "7", '""', ""]
    catalogs_df = catalogs(spark, f" {valid}\n", '{"dataset": null}', *invalid)
    actual = (
        find_download(catalogs_df).orderBy("catalog_id").drop("catalog_id").collect()
    )
    assert actual == [(True, "a"), (True, None)] + [(False, None)] * len(invalid)
    assert select_distributions(catalogs_df).count() == 1


def test_extract_is_fetched_once_unless_forced(spark, tmp_path):
    extract = tmp_path / "extract.csv"
    catalog = tmp_path / "catalog.json"
    catalog.write_text(
        json.dumps({"dataset": [dataset("wanted", ("CSV", extract.as_uri()))]})
    )

    def fetch(title="wanted", **options) -> str:
        path = fetch_extract(
            spark, catalog.as_uri(), str(tmp_path / "downloads"), title, **options
        )
        return Path(locate_in_task(path)[1]).read_text()

    extract.write_text("first")
    assert fetch() == "first"
    extract.write_text("second")
    assert fetch() == "first"
    assert fetch(force=True) == "second"
    with pytest.raises(UnusableSource, match="no ZIP or CSV"):
        fetch("another")

    catalog.write_text(
        json.dumps({"dataset": [dataset("wanted", ("CSV", "ftp://host.example/x"))]})
    )
    with pytest.raises(UnusableSource, match="unsafe"):
        fetch()


def test_trailing_content_cannot_bypass_catalog_validation(spark):
    valid = json.dumps({"dataset": [dataset(EXTRACT_TITLE, ("CSV", "a.csv"))]})
    suffixes = [
        '], "x": [',
        '], "sealed": true} junk',
        "]",
        ', {"_seal": "0"}]',
        ', {"x": [0',
        ", {}",
    ]
    catalogs_df = catalogs(spark, valid, *(valid + suffix for suffix in suffixes))
    accepted_df = find_download(catalogs_df).where(
        "is_whole OR download_url IS NOT NULL"
    )
    assert accepted_df.collect() == [(0, True, "a.csv")]
