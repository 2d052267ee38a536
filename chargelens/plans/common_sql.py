"""DuckDB CTEs and SQL expression helpers shared by the ``*_sql`` modules."""


def text(column: str) -> str:
    return f"nullif(trim({column}, ' '), '')"


def number(column: str) -> str:
    cleaned = f"replace(trim({column}, ' '), ',', '')"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND isfinite(try_cast({cleaned} AS DOUBLE)) THEN try_cast({cleaned} AS DOUBLE) END"
    )


def parse_int(column: str) -> str:
    cleaned = f"replace(trim({column}, ' '), ',', '')"
    return f"CASE WHEN regexp_full_match({cleaned}, '[+-]?[0-9]+') THEN try_cast({cleaned} AS INT) END"


def round_half_away(value: str, decimals: int) -> str:
    """Return SQL that rounds half away from zero, casting to DECIMAL first to remove floating-point noise."""
    return f"round(({value})::DECIMAL(38, {decimals + 6}), {decimals})::DOUBLE"


def to_latin1(value: str) -> str:
    return rf"""regexp_replace(translate({value}, '–—’“”', '--''""'), '[^\x00-\xFF]', '?', 'g')"""


PROVIDER_ATTRIBUTES = "last_name, first_name, credential, specialty"
PROVIDER_ATTRIBUTES_ALIASED = """
last_name AS rndrg_prvdr_last_org_name, first_name AS rndrg_prvdr_first_name,
credential AS rndrg_prvdr_crdntl, specialty AS rndrg_prvdr_type"""
HAS_KEYS = (
    "npi IS NOT NULL AND code IS NOT NULL AND zip IS NOT NULL AND state IS NOT NULL"
)
IS_ELIGIBLE = "submitted IS NOT NULL AND allowed > 0 AND specialty IS NOT NULL"
IS_VISIT = "code IN ('99211', '99212', '99213', '99214', '99215')"

STANDARD_LINES = f"""
standard_lines AS (
    SELECT {text("rndrng_npi")} AS npi,
           {text("rndrng_prvdr_last_org_name")} AS last_name,
           {text("rndrng_prvdr_first_name")} AS first_name,
           {text("rndrng_prvdr_crdntls")} AS credential,
           {text("rndrng_prvdr_type")} AS specialty,
           {text("hcpcs_cd")} AS code,
           {text("hcpcs_desc")} AS description,
           {text("rndrng_prvdr_zip5")} AS zip,
           upper({text("rndrng_prvdr_state_abrvtn")}) AS state,
           {text("place_of_srvc")} AS place,
           {parse_int("tot_benes")} AS beneficiaries,
           {number("tot_srvcs")} AS services,
           {number("avg_sbmtd_chrg")} AS submitted,
           {number("avg_mdcr_alowd_amt")} AS allowed,
           {number("avg_mdcr_pymt_amt")} AS payment,
           published_at, received_at
    FROM service_lines_raw)"""

LINES = f"{STANDARD_LINES}, lines AS (SELECT * FROM standard_lines WHERE {HAS_KEYS})"

LEGACY_LINES = f"""
legacy_lines AS (
    SELECT {text("rndrg_npi")} AS npi,
           {text("rndrg_prvdr_last_org_name")} AS last_name,
           {text("rndrg_prvdr_first_name")} AS first_name,
           {text("rndrg_prvdr_crdntl")} AS credential,
           {text("rndrg_prvdr_type")} AS specialty,
           {text("hcpcs_cd")} AS code,
           {text("hcpcs_desc")} AS description,
           {text("rndrg_prvdr_zip5")} AS zip,
           upper({text("rndrg_prvdr_state_abrvtn")}) AS state,
           {text("place_of_srvc")} AS place,
           NULL::INT AS beneficiaries,
           {number("tot_srvcs")} AS services,
           {number("avg_srvc_smtd_chrg")} AS submitted,
           {number("avg_medcr_alwd_amt")} AS allowed,
           {number("avg_medcr_pymt_amt")} AS payment
    FROM service_lines_legacy WHERE {HAS_KEYS})"""

# All stored facts, left-joined to the provider and geography dimensions.
FACTS = """
facts AS (
    SELECT fact_id, rndrg_npi AS npi, hcpcs_cd AS code, rndrg_prvdr_zip5 AS zip,
           place_of_srvc AS place, tot_benes AS beneficiaries, tot_srvcs AS services,
           avg_srvc_smtd_chrg AS submitted, avg_medcr_alwd_amt AS allowed,
           avg_medcr_pymt_amt AS payment, stored_providers.rndrg_npi IS NOT NULL AS has_provider,
           rndrg_prvdr_last_org_name AS last_name, rndrg_prvdr_first_name AS first_name,
           rndrg_prvdr_type AS specialty, rndrg_prvdr_state_abrvtn AS state
    FROM stored_facts
    LEFT JOIN stored_providers USING (rndrg_npi)
    LEFT JOIN stored_geography USING (rndrg_prvdr_zip5))"""

ELIGIBLE = f"""{FACTS},
eligible AS (SELECT *, submitted / allowed AS markup FROM facts WHERE {IS_ELIGIBLE})"""

SCORED = f"""{ELIGIBLE},
scored AS (
    SELECT *, peers >= 10 AND markup > baseline * 1.2::DOUBLE AS flagged,
           {round_half_away("markup", 2)} AS shown_markup, {round_half_away("baseline", 2)} AS shown_baseline
    FROM (SELECT *, count(*) OVER same AS peers, {round_half_away("avg(markup) OVER same", 6)} AS baseline
          FROM eligible WINDOW same AS (PARTITION BY specialty, code)))"""

ANOMALY_SORT_ORDER = "shown_markup DESC, npi, code, submitted, allowed, fact_id"

STORED_GROUPS = """
stored_groups AS (
    SELECT benchmark_id, rndrg_prvdr_type AS specialty, hcpcs_cd AS code,
           peer_avg_markup_ratio AS stored_ratio, peer_row_count AS stored_count
    FROM stored_benchmarks)"""
