"""DuckDB SQL equivalents of the jobs in `chargelens.plans.loading`."""

from chargelens.plans.common_sql import (
    PROVIDER_ATTRIBUTES,
    PROVIDER_ATTRIBUTES_ALIASED,
    FACTS,
    IS_ELIGIBLE,
    LEGACY_LINES,
    LINES,
    round_half_away,
    text,
)
from chargelens.plans.extracts_sql import REJECTED_LINES

_FACT_COLUMNS = """
npi AS rndrg_npi, code AS hcpcs_cd, zip AS rndrg_prvdr_zip5, place AS place_of_srvc,
beneficiaries AS tot_benes, services AS tot_srvcs, submitted AS avg_srvc_smtd_chrg,
allowed AS avg_medcr_alwd_amt, payment AS avg_medcr_pymt_amt"""

WAREHOUSE_LOAD = f"""
WITH {LINES},
loaded AS (SELECT * FROM lines WHERE state IN ('FL', 'GA')),
peer_groups AS (
    SELECT {round_half_away("avg(submitted / allowed)", 6)} AS baseline
    FROM loaded WHERE {IS_ELIGIBLE} GROUP BY specialty, code)
SELECT 'FL,GA' AS scope, count(DISTINCT npi) AS providers, count(DISTINCT code) AS procedures,
       count(DISTINCT zip) AS zips, count(*) AS facts,
       (SELECT count(*) FROM peer_groups) AS benchmark_groups,
       count(*) FILTER ({IS_ELIGIBLE}) AS benchmarked_lines,
       coalesce(sum(services), 0) AS total_services,
       (SELECT avg(baseline) FROM peer_groups) AS mean_peer_markup
FROM loaded
"""

WAREHOUSE_RELOAD = f"""
WITH {LINES},
counts(table_name, rows_before, rows_offered, unknown_keys) AS (
    SELECT 'dim_providers', (SELECT count(*) FROM stored_providers), count(DISTINCT npi),
           count(DISTINCT npi) FILTER (npi NOT IN (SELECT rndrg_npi FROM stored_providers))
    FROM lines
    UNION ALL
    SELECT 'dim_procedures', (SELECT count(*) FROM stored_procedures), count(DISTINCT code),
           count(DISTINCT code) FILTER (code NOT IN (SELECT hcpcs_cd FROM stored_procedures))
    FROM lines
    UNION ALL
    SELECT 'dim_geography', (SELECT count(*) FROM stored_geography), count(DISTINCT zip),
           count(DISTINCT zip) FILTER (zip NOT IN (SELECT rndrg_prvdr_zip5 FROM stored_geography))
    FROM lines
    UNION ALL
    SELECT 'fact_provider_services', (SELECT count(*) FROM stored_facts), count(*), NULL FROM lines
    UNION ALL
    SELECT 'dim_benchmarks', (SELECT count(*) FROM stored_benchmarks),
           count(DISTINCT (specialty, code)), NULL
    FROM lines WHERE {IS_ELIGIBLE})
SELECT table_name, rows_before, rows_offered, coalesce(unknown_keys, rows_offered) AS rows_added,
       CASE WHEN unknown_keys IS NULL THEN rows_before ELSE 0 END AS rows_removed,
       rows_before + rows_added - rows_removed AS rows_after
FROM counts
"""

STRICT_STATE_LOADS = f"""
WITH {LINES},
faults AS (
    SELECT upper({text("rndrng_prvdr_state_abrvtn")}) AS state, sum(len(reasons))::BIGINT AS bad
    FROM ({REJECTED_LINES}) WHERE reasons[1] LIKE 'bad%' GROUP BY 1)
SELECT state, count(*) AS lines, coalesce(bad, 0) AS malformed_values,
       CASE WHEN bad IS NULL THEN 'loaded' ELSE 'refused' END AS status,
       count(DISTINCT npi) FILTER (bad IS NULL) AS providers,
       count(*) FILTER (bad IS NULL) AS facts,
       count(DISTINCT (specialty, code)) FILTER (bad IS NULL AND {IS_ELIGIBLE}) AS benchmark_groups
FROM lines LEFT JOIN faults USING (state)
WHERE regexp_full_match(state, '[A-Z][A-Z]') GROUP BY state, bad
"""

RELEASE_BACKFILL = f"""
WITH {LINES}, {LEGACY_LINES},
offered AS (
    SELECT 1 AS load_no, npi, {PROVIDER_ATTRIBUTES} FROM legacy_lines
    UNION ALL SELECT 2, npi, {PROVIDER_ATTRIBUTES} FROM lines)
SELECT npi AS rndrg_npi, {PROVIDER_ATTRIBUTES_ALIASED}, ['legacy', 'latest'][load_no] AS first_release,
       count(*) FILTER (load_no = 2) OVER (PARTITION BY npi) AS fact_rows
FROM offered QUALIFY row_number() OVER (PARTITION BY npi ORDER BY load_no, {PROVIDER_ATTRIBUTES}) = 1
"""

PROVIDER_INSERT_NEW = f"""
WITH {LINES}
SELECT *, false AS is_new FROM stored_providers
UNION ALL
SELECT npi, {PROVIDER_ATTRIBUTES}, true FROM lines WHERE npi NOT IN (SELECT rndrg_npi FROM stored_providers)
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY {PROVIDER_ATTRIBUTES}) = 1
"""

PROCEDURE_INSERT_NEW = f"""
WITH {LINES}
SELECT *, false AS is_new FROM stored_procedures
UNION ALL
SELECT code, min(description), true FROM lines
WHERE code NOT IN (SELECT hcpcs_cd FROM stored_procedures) GROUP BY code
"""

GEOGRAPHY_INSERT_NEW = f"""
WITH {LINES}
SELECT *, false AS is_new FROM stored_geography
UNION ALL
SELECT zip, min(state), true FROM lines
WHERE zip NOT IN (SELECT rndrg_prvdr_zip5 FROM stored_geography) GROUP BY zip
"""

RELOADED_FACTS_WITHOUT_IDS = f"WITH {LINES} SELECT {_FACT_COLUMNS} FROM lines"

FACT_UPSERT = f"""
WITH {LINES}, {FACTS},
incoming AS (
    SELECT *, [npi, code, zip, place] AS line FROM lines
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY published_at DESC, received_at DESC,
        submitted DESC, allowed DESC, payment DESC, services DESC, beneficiaries DESC) = 1),
held AS (
    SELECT *, [npi, code, zip, place] AS line FROM facts
    QUALIFY fact_id = max(fact_id) OVER (PARTITION BY line))
SELECT {_FACT_COLUMNS}, 'updated' AS merge_action FROM incoming SEMI JOIN held USING (line)
UNION ALL SELECT {_FACT_COLUMNS}, 'inserted' FROM incoming ANTI JOIN held USING (line)
UNION ALL SELECT {_FACT_COLUMNS}, 'kept' FROM held ANTI JOIN incoming USING (line)
"""

STAR_FLAT_EXPORT = """
SELECT fact_id, rndrg_npi, rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_crdntl,
       rndrg_prvdr_type, hcpcs_cd, hcpcs_desc, rndrg_prvdr_zip5, rndrg_prvdr_state_abrvtn,
       place_of_srvc, tot_benes, tot_srvcs, avg_srvc_smtd_chrg, avg_medcr_alwd_amt,
       avg_medcr_pymt_amt, peer_avg_markup_ratio, peer_row_count
FROM stored_facts
JOIN stored_providers USING (rndrg_npi)
JOIN stored_procedures USING (hcpcs_cd)
LEFT JOIN stored_geography USING (rndrg_prvdr_zip5)
LEFT JOIN stored_benchmarks USING (rndrg_prvdr_type, hcpcs_cd)
"""
