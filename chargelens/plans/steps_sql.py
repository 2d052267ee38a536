"""DuckDB SQL equivalents of `chargelens.plans.steps`."""

from chargelens.plans.benchmarks_sql import PEER_STATS
from chargelens.plans.common_sql import (
    PROVIDER_ATTRIBUTES,
    PROVIDER_ATTRIBUTES_ALIASED,
    LINES,
    number,
    parse_int,
)
from chargelens.plans.extracts_sql import STANDARDIZE_LINES
from chargelens.plans.loading_sql import RELOADED_FACTS_WITHOUT_IDS
from chargelens.plans.scoring_sql import PROVIDER_PEER_BENCHMARK

RESOLVE_ALIASES = """
SELECT rndrng_npi AS rndrg_npi, rndrng_prvdr_last_org_name AS rndrg_prvdr_last_org_name,
       rndrng_prvdr_first_name AS rndrg_prvdr_first_name, rndrng_prvdr_crdntls AS rndrg_prvdr_crdntl,
       rndrng_prvdr_type AS rndrg_prvdr_type, hcpcs_cd, hcpcs_desc,
       rndrng_prvdr_zip5 AS rndrg_prvdr_zip5, rndrng_prvdr_state_abrvtn AS rndrg_prvdr_state_abrvtn,
       place_of_srvc, tot_benes, tot_srvcs, avg_sbmtd_chrg AS avg_srvc_smtd_chrg,
       avg_mdcr_alowd_amt AS avg_medcr_alwd_amt, avg_mdcr_pymt_amt AS avg_medcr_pymt_amt
FROM service_lines_raw
"""

CLEAN_TEXT = f"SELECT COLUMNS('^(rndrg|hcpcs|place)_') FROM ({STANDARDIZE_LINES})"

CLEAN_NUMERIC = rf"""
SELECT {parse_int("tot_benes")} AS tot_benes, {number("tot_srvcs")} AS tot_srvcs,
       {number("avg_srvc_smtd_chrg")} AS avg_srvc_smtd_chrg,
       {number("avg_medcr_alwd_amt")} AS avg_medcr_alwd_amt,
       {number("avg_medcr_pymt_amt")} AS avg_medcr_pymt_amt,
       COLUMNS('^((tot|avg)_.*)') AS "\1_as_received"
FROM ({RESOLVE_ALIASES})
"""

FILTER_STATES = (
    f"FROM ({STANDARDIZE_LINES}) WHERE rndrg_prvdr_state_abrvtn IN ('FL', 'GA')"
)

REQUIRE_KEYS = f"""
FROM ({STANDARDIZE_LINES}) WHERE (rndrg_npi || hcpcs_cd || rndrg_prvdr_zip5) IS NOT NULL
"""

DIM_PROVIDERS = f"""
WITH {LINES} SELECT npi AS rndrg_npi, {PROVIDER_ATTRIBUTES_ALIASED} FROM lines
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY {PROVIDER_ATTRIBUTES}) = 1
"""

DIM_PROCEDURES = f"""
WITH {LINES} SELECT code AS hcpcs_cd, min(description) AS hcpcs_desc FROM lines GROUP BY 1
"""

DIM_GEOGRAPHY = f"""
WITH {LINES}
SELECT zip AS rndrg_prvdr_zip5, min(state) AS rndrg_prvdr_state_abrvtn FROM lines GROUP BY 1
"""

FACT_PROJECTION = RELOADED_FACTS_WITHOUT_IDS

SURROGATE_IDS = f"""
SELECT row_number() OVER (ORDER BY line) AS fact_id, * FROM ({FACT_PROJECTION}) AS line
"""

MARKUP_LINES = f"""
SELECT *, avg_srvc_smtd_chrg / avg_medcr_alwd_amt AS markup FROM ({REQUIRE_KEYS})
WHERE (rndrg_prvdr_state_abrvtn || rndrg_prvdr_type) IS NOT NULL
  AND avg_medcr_alwd_amt > 0 AND markup IS NOT NULL
"""

JOIN_PROVIDERS = """
SELECT rndrg_npi, * EXCLUDE (rndrg_npi) FROM stored_facts JOIN stored_providers USING (rndrg_npi)
"""

JOIN_PROCEDURES = """
SELECT hcpcs_cd, * EXCLUDE (hcpcs_cd) FROM stored_facts JOIN stored_procedures USING (hcpcs_cd)
"""

JOIN_BENCHMARKS = f"""
SELECT rndrg_prvdr_type, hcpcs_cd, line.* EXCLUDE (rndrg_prvdr_type, hcpcs_cd),
       peer_avg_markup_ratio, peer_row_count
FROM ({JOIN_PROVIDERS}) AS line JOIN stored_benchmarks USING (rndrg_prvdr_type, hcpcs_cd)
"""

JOIN_PEER_STATS = f"""
SELECT rndrg_prvdr_type, hcpcs_cd, * EXCLUDE (rndrg_prvdr_type, hcpcs_cd)
FROM ({JOIN_PROVIDERS}) JOIN ({PEER_STATS}) USING (rndrg_prvdr_type, hcpcs_cd)
"""

PEER_DELTAS = f"SELECT * EXCLUDE (benchmark_variance_risk_points) FROM ({PROVIDER_PEER_BENCHMARK})"
