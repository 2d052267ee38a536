"""Standard service line fields, their header aliases, and the schemas of the five warehouse tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from chargelens import columns as c

# Standard fields in column order, each mapped to its accepted extract headers in priority order.
HEADER_ALIASES = {
    c.NPI: ("rndrng_npi", "rndrg_npi"),
    c.LAST_NAME: ("rndrng_prvdr_last_org_name", "rndrg_prvdr_last_org_name"),
    c.FIRST_NAME: ("rndrng_prvdr_first_name", "rndrg_prvdr_first_name"),
    c.CREDENTIAL: ("rndrng_prvdr_crdntls", "rndrg_prvdr_crdntl", "rndrg_prvdr_crdntls"),
    c.SPECIALTY: ("rndrng_prvdr_type", "rndrg_prvdr_type"),
    c.CODE: ("hcpcs_cd",),
    c.DESCRIPTION: ("hcpcs_desc",),
    c.ZIP: ("rndrng_prvdr_zip5", "rndrg_prvdr_zip5"),
    c.STATE: ("rndrng_prvdr_state_abrvtn", "rndrg_prvdr_state_abrvtn"),
    c.PLACE: ("place_of_srvc",),
    c.BENEFICIARIES: ("tot_benes",),
    c.SERVICES: ("tot_srvcs",),
    c.SUBMITTED: ("avg_sbmtd_chrg", "avg_srvc_smtd_chrg"),
    c.ALLOWED: ("avg_mdcr_alowd_amt", "avg_medcr_alwd_amt"),
    c.PAYMENT: ("avg_mdcr_pymt_amt", "avg_medcr_pymt_amt"),
}
STANDARD_FIELDS = tuple(HEADER_ALIASES)

_TYPES = {
    c.BENEFICIARIES: IntegerType(),
    c.SERVICES: DoubleType(),
    c.SUBMITTED: DoubleType(),
    c.ALLOWED: DoubleType(),
    c.PAYMENT: DoubleType(),
    c.FACT_ID: LongType(),
    c.BENCHMARK_ID: LongType(),
    c.PEER_SUBMITTED: DoubleType(),
    c.PEER_ALLOWED: DoubleType(),
    c.PEER_PAYMENT: DoubleType(),
    c.BASELINE: DoubleType(),
    c.PEER_COUNT: LongType(),
    c.COMPUTED_AT: TimestampNTZType(),
    c.PUBLISHED_AT: TimestampNTZType(),
    c.RECEIVED_AT: TimestampNTZType(),
}


def build_schema(*names: str) -> StructType:
    """Build a schema for the given columns. Natural keys are strings to preserve leading zeros."""
    return StructType(
        [StructField(name, _TYPES.get(name, StringType())) for name in names]
    )


PROVIDERS = "dim_providers"
PROCEDURES = "dim_procedures"
GEOGRAPHY = "dim_geography"
FACTS = "fact_provider_services"
BENCHMARKS = "dim_benchmarks"

# The first column of each table is its primary key.
TABLE_SCHEMAS = {
    PROVIDERS: build_schema(c.NPI, *c.PROVIDER_ATTRIBUTES),
    PROCEDURES: build_schema(c.CODE, c.DESCRIPTION),
    GEOGRAPHY: build_schema(c.ZIP, c.STATE),
    FACTS: build_schema(c.FACT_ID, *c.LINE_IDENTITY, *c.MEASURES),
    BENCHMARKS: build_schema(
        c.BENCHMARK_ID,
        *c.PEER_KEY,
        c.PEER_SUBMITTED,
        c.PEER_ALLOWED,
        c.PEER_PAYMENT,
        c.BASELINE,
        c.PEER_COUNT,
        c.COMPUTED_AT,
    ),
}
DIMENSION_KEYS = {PROVIDERS: c.NPI, PROCEDURES: c.CODE, GEOGRAPHY: c.ZIP}


def resolve_header_positions(headers: Sequence[str]) -> dict[str, int]:
    """Map each standard field to its index in ``headers``, omitting missing fields.

    Matching is case-insensitive and uses the last occurrence of a duplicate header. The mapping applies
    to the whole file: a blank value under the preferred alias never falls back to another alias.
    """
    header_positions = {
        header.lower(): position for position, header in enumerate(headers)
    }
    candidates = {
        field: [
            header_positions[header] for header in aliases if header in header_positions
        ]
        for field, aliases in HEADER_ALIASES.items()
    }
    return {field: positions[0] for field, positions in candidates.items() if positions}


def find_missing_required_fields(headers: Sequence[str]) -> list[str]:
    """Return the required fields that have no match in ``headers``."""
    positions = resolve_header_positions(headers)
    return [field for field in c.REQUIRED if field not in positions]
