"""Input table names and schemas."""

from pyspark.sql.types import StringType, StructField, StructType

from chargelens import columns as c
from chargelens import schema

RAW_LINES = "service_lines_raw"
LEGACY_LINES = "service_lines_legacy"
DOWNLOADS = "source_files"
CATALOGS = "catalog_docs"
DEFINITIONS = "schema_objects"
REPLIES = "model_replies"

# Maps each warehouse table to the input table that holds its data from a previous load.
STORED_TABLES = {
    schema.PROVIDERS: "stored_providers",
    schema.PROCEDURES: "stored_procedures",
    schema.GEOGRAPHY: "stored_geography",
    schema.FACTS: "stored_facts",
    schema.BENCHMARKS: "stored_benchmarks",
}

RAW_LINE_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in (
            "rndrng_npi",
            "rndrng_prvdr_last_org_name",
            "rndrng_prvdr_first_name",
            "rndrng_prvdr_crdntls",
            "rndrng_prvdr_ent_cd",
            "rndrng_prvdr_st1",
            "rndrng_prvdr_state_abrvtn",
            "rndrng_prvdr_zip5",
            "rndrng_prvdr_type",
            "hcpcs_cd",
            "hcpcs_desc",
            "place_of_srvc",
            "tot_benes",
            "tot_srvcs",
            "avg_sbmtd_chrg",
            "avg_mdcr_alowd_amt",
            "avg_mdcr_pymt_amt",
        )
    ]
    + schema.build_schema(c.PUBLISHED_AT, c.RECEIVED_AT).fields
)
DOWNLOAD_SCHEMA = (
    "file_id bigint, download_url string, fetched_at timestamp_ntz, file_bytes binary"
)
CATALOG_SCHEMA = "catalog_id bigint, fetched_at timestamp_ntz, catalog_json string"
DEFINITION_SCHEMA = "object_name string, object_kind string, sql_text string"
REPLY_SCHEMA = f"reply_id bigint, model string, {c.NPI} string, {c.CODE} string, reply_text string, error_message string"


def build_raw_schema(*fields: str) -> StructType:
    """Prune the raw schema to the four required keys plus the given standard fields or timestamps."""
    selected_columns = {
        schema.HEADER_ALIASES.get(name, [name])[0] for name in (*c.REQUIRED, *fields)
    }
    return StructType(
        [field for field in RAW_LINE_SCHEMA if field.name in selected_columns]
    )
