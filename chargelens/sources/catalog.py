"""Look up download URLs in the publisher's JSON dataset catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXTRACT_TITLE = "Practitioner Services - by Provider and Procedure"

# Supported formats in priority order. ZIP is preferred because the download is smaller.
_FORMATS = ("ZIP", "CSV")
_DISTRIBUTION_SCHEMA = "struct<format: string, downloadURL: string>"
_DATASET_SCHEMA = f"struct<title: string, distribution: array<{_DISTRIBUTION_SCHEMA}>>"
_CATALOG_WITH_SENTINEL_SCHEMA = (
    f"struct<dataset: array<{_DATASET_SCHEMA}>, _seal: string>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def select_distributions(catalogs_df: DataFrame) -> DataFrame:
    """Select the first ZIP download per catalog and title, falling back to the first CSV, then to nulls.

    For duplicate titles within a catalog, the first dataset is used even if it has no usable download.
    """
    datasets_df = catalogs_df.select(
        "catalog_id",
        F.posexplode(_parse_catalog("catalog_json")["dataset"]).alias(
            "place", "dataset"
        ),
    )
    return (
        datasets_df.where(F.isnotnull("dataset.title"))
        .groupBy("catalog_id", "dataset.title")
        .agg(
            F.min_by(
                _select_preferred_distribution(F.col("dataset.distribution")), "place"
            ).alias("pick")
        )
        .select(
            "catalog_id",
            "title",
            F.upper("pick.format").alias("file_format"),
            F.col("pick.downloadURL").alias("download_url"),
        )
    )


def find_download(catalogs_df: DataFrame, title: str = EXTRACT_TITLE) -> DataFrame:
    """Return each catalog's JSON validity flag (``is_whole``) and its ``download_url`` for ``title``."""
    parsed_df = catalogs_df.select(
        "catalog_id", _parse_catalog("catalog_json").alias("catalog")
    )
    dataset = F.get(
        F.filter("catalog.dataset", lambda entry: entry["title"] == title), 0
    )
    return parsed_df.select(
        "catalog_id",
        F.isnotnull("catalog").alias("is_whole"),
        _select_preferred_distribution(dataset["distribution"])["downloadURL"].alias(
            "download_url"
        ),
    )


def _parse_catalog(json_col: str) -> Column:
    """Parse a catalog, returning null unless the input is exactly one complete JSON object.

    Spark partially parses truncated JSON and ignores trailing text. To detect both, the input is wrapped
    in an array and followed by a sentinel that the parser only reaches after consuming the whole input.
    The sentinel is the input's own SHA-256 digest, so the input cannot contain it.
    """
    sentinel = F.sha2(json_col, 256)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(', {"_seal": "'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json, f"array<{_CATALOG_WITH_SENTINEL_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    # Filter a single-element array so that both checks share one parse.
    validated = F.filter(
        F.array(parsed), lambda x: (F.size(x) == 2) & (F.get(x, 1)["_seal"] == sentinel)
    )
    return F.get(F.get(validated, 0), 0)


def _select_preferred_distribution(distributions: Column) -> Column:
    def find_first_usable(file_format: str) -> Column:
        candidates = F.filter(
            distributions,
            lambda x: (F.upper(x["format"]) == file_format) & (x["downloadURL"] != ""),
        )
        return F.get(candidates, 0)

    return F.coalesce(*(find_first_usable(file_format) for file_format in _FORMATS))
