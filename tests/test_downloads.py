"""Tests for parsing downloaded bytes. The files are synthetic, and some are deliberately corrupt."""

import csv
import io
import math
import re
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from chargelens import columns as c
from chargelens.errors import UnusableSource
from chargelens.plans import extracts, extracts_sql, loading, streams
from chargelens.plans.inputs import DataFolder
from chargelens.schema import HEADER_ALIASES, FACTS
from chargelens.sources.catalog import EXTRACT_TITLE
from chargelens.sources.tables import DOWNLOAD_SCHEMA
from chargelens.warehouse.load_downloads import load_downloads
from chargelens.warehouse.store import Warehouse
from tests.builders import make_archive, write_parquet
from tests.comparing import assert_same_rows, connect

HEADER = b"Rndrng_NPI,HCPCS_Cd,Rndrng_Prvdr_Zip5,Rndrng_Prvdr_State_Abrvtn,HCPCS_Desc,Tot_Srvcs\n"
SIMPLE_CSV = HEADER + b"01,A,00501,fl,Visit,12\n"
EDGE_CASE_CSV = (
    '\ufeff"hcpcs_desc",RNDRG_NPI,x,hcpcs_cd,rndrg_prvdr_zip5,rndrg_prvdr_state_abrvtn,Tot_Srvcs\r\n'
    '"a, ""b"", c\\",02,,A,1,GA,"1,200.5"\r\n'
    "\r\n"
    '"""",03,"",A,1,GA,$5,surplus,"more, still"\r\n'
    "short\\,04\r\n"
    ",,,\r\n"
    " \r\n"
    'line\u2028separator\x85 and 5" disk,05,,A,1,GA,1'
).encode()
LARGE_CSV = HEADER + b"".join(
    b'%d,A,1,NC,"%s",1\r\n' % (n, 'é, ""'.encode() * 3000) for n in range(150)
)
EDGE_CASE_FILES = [
    SIMPLE_CSV,
    SIMPLE_CSV,
    EDGE_CASE_CSV,
    b"",
    HEADER,
    b"hcpcs_cd,HCPCS_CD, rndrng_npi\nfirst,last,1\n",
    b"rndrg_npi,rndrng_npi," + HEADER.split(b",", 1)[1] + b"7,,A,1,FL\n",
    b"PKG," + HEADER + b"x,8,A,1,FL\n",
    make_archive(
        {
            "notes.txt": b"x",
            "dir.csv/": b"",
            "in/LINES.CSV": EDGE_CASE_CSV,
            "other.csv": SIMPLE_CSV,
        }
    ),
    make_archive({"lines.csv": LARGE_CSV}),
    make_archive({"lines.csv.bak": SIMPLE_CSV}),
    make_archive({"empty.csv": b""}),
    make_archive({}),
    make_archive({"lines.csv": SIMPLE_CSV})[:-30],
    make_archive({"lines.csv": LARGE_CSV}, zipfile.ZIP_STORED).replace(
        b"149,A", b"149,B"
    ),
]


@pytest.fixture(scope="module", params=["built", "given"])
def folder(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "given":
        return data_dir
    downloads_dir = tmp_path_factory.mktemp("downloads")
    rows = [
        {"file_id": file_id, "file_bytes": content}
        for file_id, content in enumerate(EDGE_CASE_FILES)
    ]
    write_parquet(downloads_dir / "source_files.parquet", rows, DOWNLOAD_SCHEMA)
    return str(downloads_dir)


class ReferenceDownload:
    """Reference parser that reads a whole downloaded file in memory using the standard library."""

    def __init__(self, row: dict) -> None:
        self.file_id = row["file_id"]
        self.url = row["download_url"]
        self.content = row["file_bytes"]
        self.member = None
        self.headers = {}
        self.lines = []
        self.status = self._read(self.content)

    def _read(self, content: bytes) -> str:
        if content[:4] in (b"PK\x03\x04", b"PK\x05\x06"):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                csv_names = [
                    name for name in archive.namelist() if name[-4:].upper() == ".CSV"
                ]
                if not csv_names:
                    return "no_csv"
                content, self.member = archive.read(csv_names[0]), csv_names[0]
            except zipfile.BadZipFile:
                return "unreadable"
        rows = [
            row
            for row in csv.reader(re.split("\r?\n", content.decode("utf-8-sig")))
            if row
        ]
        for field, aliases in HEADER_ALIASES.items() if rows else ():
            matches = [
                header
                for alias in aliases
                for header in rows[0][::-1]
                if header.lower() == alias
            ]
            self.headers[field] = matches[0] if matches else None
        for row in rows[1:]:
            cells = dict(zip(rows[0], row))
            self.lines.append(
                {f: _clean(f, cells.get(h, "")) for f, h in self.headers.items()}
            )
        return (
            "loaded"
            if all(self.headers.get(key) for key in c.REQUIRED)
            else "missing_header"
        )

    def facts(self) -> list[dict]:
        return [line for line in self.lines if all(line[key] for key in c.REQUIRED)]


def _clean(field: str, cell: str):
    cell = cell.strip(" ")
    numeric_text = cell.replace(",", "")
    if field == c.BENEFICIARIES:
        is_int32 = (
            re.fullmatch("[+-]?[0-9]+", numeric_text)
            and -(2**31) <= int(numeric_text) < 2**31
        )
        return int(numeric_text) if is_int32 else None
    if field in c.MEASURES:
        is_numeric = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", numeric_text
        )
        return (
            float(numeric_text)
            if is_numeric and math.isfinite(float(numeric_text))
            else None
        )
    return (cell.upper() if field == c.STATE else cell) or None


def read_reference_downloads(folder: str) -> list[ReferenceDownload]:
    return [
        ReferenceDownload(row)
        for row in pq.read_table(f"{folder}/source_files.parquet").to_pylist()
    ]


def test_headers_are_resolved_per_file(spark, folder):
    expected = [
        (file.file_id, *pair)
        for file in read_reference_downloads(folder)
        for pair in file.headers.items()
    ]
    assert_same_rows(extracts.header_resolution(spark, folder).collect(), expected)


def test_records_are_parsed_with_their_source_file_header(spark, folder):
    expected = [
        (file.file_id, line)
        for file in read_reference_downloads(folder)
        for line in file.lines
    ]
    assert_same_rows(extracts.source_file_lines(spark, folder).collect(), expected)


def test_invalid_files_are_logged_and_valid_files_are_loaded(spark, folder, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    downloads_df = DataFolder(spark, folder).downloads
    load_results = load_downloads(downloads_df, warehouse).collect()
    expected = [
        (file.file_id, file.member, file.status, len(file.lines), len(file.facts()))
        for file in read_reference_downloads(folder)
    ]
    assert_same_rows(load_results, expected)
    assert {row.status for row in load_results} == {
        "loaded",
        "missing_header",
        "no_csv",
        "unreadable",
    }
    with pytest.raises(UnusableSource):
        load_downloads(downloads_df.where("length(file_bytes) = 0"), warehouse)
    assert warehouse.snapshot()[FACTS].count() == sum(row.facts for row in load_results)


def test_stream_deduplicates_files_by_content(spark, folder):
    lines_by_state = defaultdict(list)
    for file in {
        file.content: file for file in read_reference_downloads(folder)
    }.values():
        for line in file.facts():
            lines_by_state[line[c.STATE]].append(
                (file.file_id, line[c.NPI], line[c.SERVICES] or 0.0)
            )
    expected = []
    for state, lines in lines_by_state.items():
        file_ids, npis, services = zip(*lines)
        expected.append(
            (state, len(set(file_ids)), len(lines), len(set(npis)), sum(services))
        )
    assert_same_rows(streams.stream_archive_ingest(spark, folder).collect(), expected)


def test_each_catalog_resolves_to_latest_download_of_its_url(spark, data_dir):
    latest_by_url = {
        file.url: file
        for file in sorted(
            read_reference_downloads(data_dir), key=lambda file: file.file_id
        )
    }
    catalog_urls = connect(data_dir).execute(
        f"""SELECT catalog_id, json_valid(catalog_json), download_url FROM catalog_docs
            LEFT JOIN (FROM ({extracts_sql.CATALOG_PICK}) WHERE title = ?) USING (catalog_id)""",
        [EXTRACT_TITLE],
    )
    expected = []
    for catalog_id, is_valid_json, url in catalog_urls.fetchall():
        if file := latest_by_url.get(url):
            fact_count = sum(line[c.STATE] in ("FL", "GA") for line in file.facts())
            expected.append((catalog_id, url, file.file_id, file.status, fact_count))
        else:
            status = "not_fetched" if url else "no_url" if is_valid_json else "bad_json"
            expected.append((catalog_id, url, None, status, 0))
    assert_same_rows(loading.catalog_to_warehouse(spark, data_dir).collect(), expected)
