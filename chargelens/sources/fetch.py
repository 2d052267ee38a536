"""Download the catalog and the extract it references. Tasks stream both to shared storage."""

import hashlib
import shutil
import time
import uuid
from urllib.parse import urlparse
from urllib.request import urlopen

import pandas as pd
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.errors import UnusableSource
from chargelens.frames import create_status_df
from chargelens.sources.archives import BLOCK_BYTES
from chargelens.sources.catalog import EXTRACT_TITLE, find_download
from chargelens.storage.files import escape_glob, locate_in_task, qualify_path

_TIMEOUT_SECONDS = 120


def fetch_extract(
    spark: SparkSession,
    catalog_url: str,
    folder: str,
    title: str = EXTRACT_TITLE,
    *,
    force: bool = False,
) -> str:
    """Download the current extract of the dataset ``title`` under ``folder`` and return its path.

    The catalog is always downloaded. The extract is downloaded only if its URL is new or ``force`` is set.
    """

    def fetch(url: str, force: bool) -> str:
        url_df = create_status_df(spark, [(url,)], "download_url string")
        return download(url_df, folder, force=force).first().path

    catalog_df = spark.read.text(
        escape_glob(fetch(catalog_url, force=True)), wholetext=True
    )
    entry = find_download(
        catalog_df.selectExpr("0 AS catalog_id", "value AS catalog_json"), title
    ).first()
    if not entry or not entry.download_url:
        raise UnusableSource(
            f"The catalog offers no ZIP or CSV download for {title!r}."
        )
    # The catalog is untrusted input and must not be able to redirect a load to local files.
    if urlparse(entry.download_url).scheme not in (
        "https",
        urlparse(catalog_url).scheme,
    ):
        raise UnusableSource(
            f"The catalog points to an unsafe address: {entry.download_url}"
        )
    return fetch(entry.download_url, force)


def download(df: DataFrame, folder: str, *, force: bool = False) -> DataFrame:
    """Download each ``download_url`` under ``folder`` and add its location as a ``path`` column.

    The latest cached copy of a URL is reused unless ``force`` is set. Earlier copies are never overwritten.
    """
    return df.withColumn(
        "path", _build_fetch_column(qualify_path(df.sparkSession, str(folder)), force)
    )


def _build_fetch_column(folder: str, force: bool) -> Column:
    @F.pandas_udf("string")
    def fetch_all(urls: pd.Series) -> pd.Series:
        return urls.map(lambda url: _fetch_url(url, folder, force))

    return fetch_all.asNondeterministic()("download_url")


def _fetch_url(url: str, folder: str, force: bool) -> str:
    cache_uri = f"{folder}/{hashlib.sha256(url.encode()).hexdigest()[:32]}"
    fs, cache_dir = locate_in_task(cache_uri)
    fs.create_dir(cache_dir)
    entries = fs.get_file_info(FileSelector(cache_dir))
    cached_versions = [
        entry.base_name for entry in entries if entry.base_name.isdigit()
    ]
    if cached_versions and not force:
        return f"{cache_uri}/{max(cached_versions, key=int)}"

    temp_path = f"{cache_dir}/.draft-{uuid.uuid4().hex}"
    version = time.time_ns()
    with urlopen(url, timeout=_TIMEOUT_SECONDS) as response, fs.open_output_stream(
        temp_path
    ) as target:
        shutil.copyfileobj(response, target, BLOCK_BYTES)
        if target.tell() < int(response.headers.get("Content-Length", 0)):
            raise OSError(f"The download of {url} was cut off.")
    fs.move(temp_path, f"{cache_dir}/{version}")
    return f"{cache_uri}/{version}"
