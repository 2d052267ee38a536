"""DuckDB SQL equivalents of `chargelens.plans.targeting`."""

from chargelens.plans.common_sql import SCORED, ANOMALY_SORT_ORDER, text
from chargelens.plans.scoring_sql import (
    BILLING_ELASTICITY_ANOMALIES,
    EM_UPCODING_ANOMALIES,
    PROVIDER_PEER_BENCHMARK,
)

_BILLED_CODES = (
    "billed AS (SELECT DISTINCT rndrg_npi AS npi, hcpcs_cd AS code FROM stored_facts)"
)

TOP_ANOMALIES = f"""
SELECT *, row_number() OVER (ORDER BY provider_markup_ratio DESC, rndrg_npi, hcpcs_cd,
                             avg_srvc_smtd_chrg, avg_medcr_alwd_amt, fact_id)::INT AS anomaly_rank
FROM ({BILLING_ELASTICITY_ANOMALIES}) QUALIFY anomaly_rank <= 10
"""

TOP_ANOMALIES_BY_STATE = f"""
WITH {SCORED}
SELECT state, row_number() OVER (PARTITION BY state ORDER BY {ANOMALY_SORT_ORDER})::INT AS state_rank,
       fact_id, npi AS rndrg_npi, code AS hcpcs_cd, shown_markup AS provider_markup_ratio,
       shown_baseline AS peer_group_markup_baseline
FROM (SELECT * REPLACE (coalesce(state, 'UNKNOWN') AS state) FROM scored WHERE flagged)
QUALIFY state_rank <= 10
"""

ESCALATION_QUEUE = f"""
WITH {SCORED}
SELECT npi AS rndrg_npi, specialty AS rndrg_prvdr_type, flagged_lines, count(*) AS escalated_lines,
       list_sort(list(DISTINCT code)) AS escalated_codes, max(markup / baseline) AS worst_factor,
       first(fact_id ORDER BY markup / baseline DESC, fact_id) AS worst_fact_id
FROM (SELECT *, count(*) OVER (PARTITION BY npi) AS flagged_lines FROM scored WHERE flagged)
WHERE baseline > 0 AND markup > baseline * 1.4 GROUP BY 1, 2, 3
"""

PROVIDER_RISK_PROFILE = f"""
WITH volumes AS (SELECT rndrg_npi, count(*) AS stored FROM stored_facts GROUP BY 1),
markups AS (SELECT rndrg_npi, count(*) AS marked FROM ({BILLING_ELASTICITY_ANOMALIES}) GROUP BY 1),
upcoders AS (SELECT rndrg_npi, upcoding_risk_points FROM ({EM_UPCODING_ANOMALIES})),
overshoots AS (
    SELECT rndrg_npi, count(*) AS high, max(benchmark_variance_risk_points) AS worst
    FROM ({PROVIDER_PEER_BENCHMARK}) WHERE benchmark_variance_risk_points > 0 GROUP BY 1)
SELECT rndrg_npi, rndrg_prvdr_type, coalesce(stored, 0) AS fact_rows,
       coalesce(marked, 0) AS elasticity_lines, if(marked > 0, 35, 0) AS elasticity_points,
       coalesce(upcoding_risk_points, 0) AS upcoding_points,
       coalesce(high, 0) AS variance_lines, coalesce(worst, 0) AS variance_points,
       (sign(elasticity_points) + sign(upcoding_points) + sign(variance_points))::INT AS rules_hit
FROM stored_providers LEFT JOIN volumes USING (rndrg_npi) LEFT JOIN markups USING (rndrg_npi)
LEFT JOIN upcoders USING (rndrg_npi) LEFT JOIN overshoots USING (rndrg_npi)
"""

FLAG_ROLLUP = f"""
WITH {SCORED}
SELECT ['state_specialty', 'state', 'specialty', 'all'][grouping(state, specialty) + 1] AS grain,
       state, specialty AS rndrg_prvdr_type, count(*) AS eligible_lines,
       count(*) FILTER (flagged) AS flagged_lines,
       count(DISTINCT npi) FILTER (flagged) AS flagged_providers,
       100.0::DOUBLE * flagged_lines / eligible_lines AS flagged_pct,
       coalesce(sum((submitted - baseline * allowed) * services) FILTER (flagged), 0)
           AS excess_charges
FROM (SELECT * REPLACE (coalesce(state, 'UNKNOWN') AS state) FROM scored)
GROUP BY CUBE (state, specialty) HAVING count(*) > 0
"""

ZIP_HOTSPOTS = f"""
WITH {SCORED}
SELECT zip AS rndrg_prvdr_zip5, state, count(*) AS eligible_lines,
       count(*) FILTER (flagged) AS flagged_lines,
       count(DISTINCT npi) FILTER (flagged) AS flagged_providers, sum(chance) AS expected_flags,
       flagged_lines / nullif(expected_flags, 0) AS flag_ratio
FROM (SELECT *, avg(flagged::INT) OVER (PARTITION BY specialty, code) AS chance FROM scored)
GROUP BY zip, state HAVING count(*) >= 30
"""

SHARED_ADDRESS_NETWORKS = f"""
WITH RECURSIVE presence AS (
    SELECT DISTINCT {text("rndrng_npi")} AS npi, upper({text("rndrng_prvdr_st1")}) AS street,
           {text("rndrng_prvdr_zip5")} AS zip
    FROM service_lines_raw WHERE npi IS NOT NULL AND street IS NOT NULL AND zip IS NOT NULL),
links AS (
    SELECT DISTINCT a.npi, b.npi AS neighbour FROM presence a JOIN presence b USING (street, zip)),
reached(npi, origin) AS (
    SELECT npi, npi FROM presence
    UNION SELECT neighbour, origin FROM reached JOIN links USING (npi) WHERE origin < neighbour)
SELECT npi AS rndrg_npi, addresses, min(origin) AS network_id,
       count(*) OVER (PARTITION BY network_id) AS network_size
FROM reached JOIN (SELECT npi, count(*) AS addresses FROM presence GROUP BY 1) USING (npi)
GROUP BY npi, addresses
"""

SIMILAR_BILLING_PROFILES = f"""
WITH {_BILLED_CODES},
wide AS (SELECT *, count(*) OVER (PARTITION BY npi) AS codes FROM billed QUALIFY codes >= 15)
SELECT a.npi AS npi_a, b.npi AS npi_b, count(*)::INT AS shared_codes,
       count(*) / (a.codes + b.codes - count(*)) AS similarity
FROM wide a JOIN wide b ON a.code = b.code AND a.npi < b.npi
GROUP BY a.npi, b.npi, a.codes, b.codes HAVING 17 * count(*) >= 7 * (a.codes + b.codes)
"""

CODES_BILLED_TOGETHER = f"""
WITH {_BILLED_CODES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS billers,
           (SELECT count(DISTINCT npi) FROM billed) AS everyone
    FROM billed)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS providers_both, a.billers AS providers_a,
       b.billers AS providers_b, count(*) / a.billers AS confidence_a_to_b,
       count(*) * a.everyone / (a.billers * b.billers) AS lift
FROM counted a JOIN counted b ON a.npi = b.npi AND a.code < b.code
GROUP BY a.code, b.code, a.billers, b.billers, a.everyone
HAVING count(*) >= 5 AND count(*) * 200 >= a.everyone
"""
