"""DuckDB SQL equivalents of the jobs in `chargelens.plans.health`."""

from chargelens.plans.benchmarks_sql import BENCHMARKS_FROM_LINES, BENCHMARKS_FROM_STAR
from chargelens.plans.common_sql import ELIGIBLE, FACTS, SCORED, STORED_GROUPS
from chargelens.plans.loading_sql import (
    PROCEDURE_INSERT_NEW,
    PROVIDER_INSERT_NEW,
    RELOADED_FACTS_WITHOUT_IDS,
)
from chargelens.plans.scoring_sql import (
    BILLING_ELASTICITY_ANOMALIES,
    EM_UPCODING_ANOMALIES,
    PROVIDER_PEER_BENCHMARK,
)

_LEGACY_NAME_PATTERN = (
    "Rndrng_(Npi|Prvdr_(Last_Org_Name|First_Name|Crdntls?|Type|Zip5|State_Abrvtn))"
)
_TOKENS = rf"""
tokenized AS (
    SELECT *, regexp_extract_all(sql_text, '[\pL\pN_]+|[^\pL\pN_]+') AS tokens,
           list_filter(tokens, lambda token: regexp_full_match(token, '{_LEGACY_NAME_PATTERN}')) AS hits
    FROM schema_objects)"""

_UNCHANGED_TABLES = """
SELECT 'dim_providers' AS name, count(*) AS n FROM stored_providers
UNION ALL SELECT 'dim_procedures', count(*) FROM stored_procedures
UNION ALL SELECT 'fact_provider_services', count(*) FROM stored_facts"""

_VIEWS_WITHOUT_BENCHMARKS = f"""
SELECT 'em_upcoding_anomalies' AS name, count(*) AS n, sum(upcoding_risk_points) AS points
FROM ({EM_UPCODING_ANOMALIES})
UNION ALL SELECT 'provider_peer_benchmark', count(*), sum(benchmark_variance_risk_points)
FROM ({PROVIDER_PEER_BENCHMARK})"""

_FRESH_VIEWS = f"""{_VIEWS_WITHOUT_BENCHMARKS}
UNION ALL SELECT 'billing_elasticity_anomalies', count(*), sum(elasticity_risk_points)
FROM ({BILLING_ELASTICITY_ANOMALIES})"""

CANONICAL_NAMES = f"""
WITH {_TOKENS}
SELECT object_name,
       array_to_string(list_transform(tokens, lambda token: if(
           list_contains(hits, token), 'Rndrg_' || replace(token[8:], 'Crdntls', 'Crdntl'), token
       )), '') AS canonical_sql,
       coalesce(len(hits), 0)::INT AS replacements
FROM tokenized
"""

LEGACY_NAME_AUDIT = f"""
WITH {_TOKENS}
SELECT object_name, object_kind, list_sort(list_distinct(hits)) AS legacy_names
FROM tokenized WHERE len(hits) > 0
"""

TOP_SPECIALTIES = """
SELECT rndrg_prvdr_type, count(rndrg_prvdr_type) AS providers FROM stored_providers
GROUP BY 1 HAVING providers > 0 ORDER BY 2 DESC, 1 LIMIT 10
"""

SAMPLE_FACT_ROW = """
SELECT column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM (FROM stored_facts ORDER BY fact_id LIMIT 1))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
"""

TABLE_COUNTS = f"""
SELECT 'table_rows' AS check_name, name AS subject, n::DOUBLE AS value,
       if(n > 0, 'OK', 'EMPTY') AS status
FROM ({_UNCHANGED_TABLES}
      UNION ALL SELECT 'dim_geography', count(*) FROM stored_geography
      UNION ALL SELECT 'dim_benchmarks', count(*) FROM stored_benchmarks)
"""

VIEW_COUNTS = f"""
WITH {ELIGIBLE}, {STORED_GROUPS}
SELECT 'view_rows' AS check_name, name AS subject, n::DOUBLE AS value,
       if(n > 0, 'OK', 'ZERO') AS status
FROM ({_VIEWS_WITHOUT_BENCHMARKS}
      UNION ALL SELECT 'billing_elasticity_anomalies', count(*), NULL
      FROM eligible JOIN stored_groups USING (specialty, code)
      WHERE stored_count >= 10 AND markup > stored_ratio * 1.2)
"""

BENCHMARK_PRESENCE = f"""
SELECT *, if(benchmark_groups > 0, 'OK', 'WARN') AS status
FROM (SELECT 'stored' AS benchmarks, count(*) AS benchmark_groups FROM stored_benchmarks
      UNION ALL SELECT 'refreshed', count(*) FROM ({BENCHMARKS_FROM_STAR}))
"""

DIAGNOSTICS_REPORT = f"""
WITH {ELIGIBLE},
warnings(check_name, subject, n) AS (
    SELECT 'orphans', 'rows', count(*)::DOUBLE FROM facts WHERE NOT has_provider
    UNION ALL SELECT 'orphans', 'percent', coalesce(avg(if(has_provider, 0, 100)), 0) FROM facts
    UNION ALL SELECT 'legacy_names', 'objects', count(*) FROM ({LEGACY_NAME_AUDIT})
    UNION ALL SELECT 'fairness', unnest(['unmatched', 'anomaly_gap']), 0)
SELECT * FROM ({TABLE_COUNTS}) WHERE subject <> 'dim_benchmarks'
UNION ALL SELECT 'table_rows', 'dim_benchmarks', count(*), if(count(*) > 0, 'OK', 'EMPTY')
          FROM ({BENCHMARKS_FROM_STAR})
UNION ALL SELECT 'view_rows', name, n, if(n > 0, 'OK', 'ZERO') FROM ({_FRESH_VIEWS})
UNION ALL SELECT 'top_specialty', *, 'OK' FROM ({TOP_SPECIALTIES})
UNION ALL SELECT *, if(n > 0, 'WARN', 'OK') FROM warnings
UNION ALL SELECT 'coverage', 'eligible', count(*), 'OK' FROM eligible WHERE trim(specialty, ' ') <> ''
"""

WAREHOUSE_RECONCILE = f"""
SELECT name AS object_name, 'table' AS object_kind, n AS row_count, NULL::BIGINT AS total_points
FROM ({_UNCHANGED_TABLES}
      UNION ALL SELECT 'dim_geography', 0
      UNION ALL SELECT 'dim_benchmarks', count(*) FROM ({BENCHMARKS_FROM_STAR}))
UNION ALL SELECT 'v_' || name, 'view', n, coalesce(points, 0)::BIGINT FROM ({_FRESH_VIEWS})
"""

CONSTRAINT_VIOLATIONS = """
WITH keyed(constraint_name, id) AS (
    SELECT 'pk_providers', rndrg_npi FROM stored_providers
    UNION ALL SELECT 'pk_procedures', hcpcs_cd FROM stored_procedures
    UNION ALL SELECT 'pk_geography', rndrg_prvdr_zip5 FROM stored_geography
    UNION ALL SELECT 'pk_facts', fact_id::VARCHAR FROM stored_facts
    UNION ALL SELECT 'pk_benchmarks', benchmark_id::VARCHAR FROM stored_benchmarks),
checked(constraint_name, violates) AS (
    SELECT constraint_name, count(id) OVER (PARTITION BY constraint_name, id) <> 1 FROM keyed
    UNION ALL SELECT 'unique_peer_key', count(rndrg_prvdr_type || hcpcs_cd)
                     OVER (PARTITION BY rndrg_prvdr_type, hcpcs_cd) > 1 FROM stored_benchmarks
    UNION ALL SELECT 'not_null_benchmarks', (rndrg_prvdr_type || hcpcs_cd) IS NULL
              FROM stored_benchmarks
    UNION ALL SELECT 'not_null_facts', (rndrg_npi || hcpcs_cd || rndrg_prvdr_zip5) IS NULL
              FROM stored_facts
    UNION ALL SELECT 'fk_provider', f.rndrg_npi IS NOT NULL AND NOT EXISTS (
                  FROM stored_providers d WHERE d.rndrg_npi = f.rndrg_npi) FROM stored_facts f
    UNION ALL SELECT 'fk_procedure', f.hcpcs_cd IS NOT NULL AND NOT EXISTS (
                  FROM stored_procedures d WHERE d.hcpcs_cd = f.hcpcs_cd) FROM stored_facts f
    UNION ALL SELECT 'fk_geography', f.rndrg_prvdr_zip5 IS NOT NULL AND NOT EXISTS (
                  FROM stored_geography d WHERE d.rndrg_prvdr_zip5 = f.rndrg_prvdr_zip5)
              FROM stored_facts f
    UNION ALL SELECT unnest(['pk_providers', 'pk_procedures', 'pk_geography', 'pk_facts',
                             'pk_benchmarks', 'unique_peer_key', 'not_null_benchmarks',
                             'not_null_facts', 'fk_provider', 'fk_procedure', 'fk_geography']), NULL)
SELECT constraint_name, count(violates) AS rows_checked, count(*) FILTER (violates) AS violations,
       violations = 0 AS passed
FROM checked GROUP BY 1
"""

ORPHAN_FACTS = f"""
WITH {FACTS},
orphans(dimension, missing_key, paid) AS (
    SELECT 'provider', npi, payment * services FROM facts WHERE NOT has_provider
    UNION ALL SELECT 'procedure', code, payment * services
              FROM facts ANTI JOIN stored_procedures ON code = hcpcs_cd
    UNION ALL SELECT 'geography', zip, payment * services
              FROM facts ANTI JOIN stored_geography ON zip = rndrg_prvdr_zip5)
SELECT dimension, missing_key, count(*) AS fact_rows,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM stored_facts) AS pct_of_facts,
       coalesce(sum(paid), 0) AS total_payment
FROM orphans GROUP BY 1, 2
"""

DUPLICATE_FACTS = f"""
WITH {FACTS}
SELECT npi AS rndrg_npi, code AS hcpcs_cd, zip AS rndrg_prvdr_zip5, place AS place_of_srvc,
       count(*) AS fact_rows,
       count(DISTINCT [beneficiaries, services, submitted, allowed, payment]) AS versions,
       min(fact_id) AS first_fact_id, max(fact_id) AS last_fact_id,
       coalesce(list_sum(list(services ORDER BY fact_id DESC)[2:]), 0) AS surplus_services
FROM facts GROUP BY npi, code, zip, place HAVING count(*) > 1
"""

PEER_COVERAGE = f"""
WITH {ELIGIBLE}, {STORED_GROUPS}
SELECT specialty AS rndrg_prvdr_type, count(*) AS eligible_rows, count(benchmark_id) AS covered_rows,
       eligible_rows - covered_rows AS unmatched_rows,
       count(DISTINCT code) FILTER (benchmark_id IS NULL) AS unmatched_codes,
       100.0::DOUBLE * covered_rows / eligible_rows AS coverage_pct
FROM eligible LEFT JOIN stored_groups USING (specialty, code)
WHERE trim(specialty, ' ') <> '' GROUP BY 1
"""

ANOMALY_BENCHMARK_GAP = f"""
WITH {SCORED}, {STORED_GROUPS}
SELECT specialty AS rndrg_prvdr_type, code AS hcpcs_cd, count(*) AS anomaly_rows
FROM scored ANTI JOIN stored_groups USING (specialty, code) WHERE flagged GROUP BY 1, 2
"""

FAIRNESS_VERDICT = f"""
WITH {SCORED}, {STORED_GROUPS}
SELECT (SELECT count(*) FROM stored_groups) AS benchmark_groups,
       count(*) FILTER (trim(specialty, ' ') <> '') AS eligible_rows,
       count(benchmark_id) FILTER (trim(specialty, ' ') <> '') AS covered_rows,
       eligible_rows - covered_rows AS unmatched_rows,
       if(eligible_rows > 0, 100.0::DOUBLE * covered_rows / eligible_rows, 0) AS coverage_pct,
       count(*) FILTER (flagged AND benchmark_id IS NULL) AS anomaly_gap,
       unmatched_rows = 0 AND anomaly_gap = 0 AS passed
FROM scored LEFT JOIN stored_groups USING (specialty, code)
"""

_VIEW_TOTALS = f"""
SELECT 'v_billing_elasticity_anomalies' AS view_name, count(*) AS row_count,
       count(DISTINCT npi) AS providers, 35 * count(*) AS total_points
FROM (WITH {ELIGIBLE}, {STORED_GROUPS}
      FROM eligible JOIN stored_groups USING (specialty, code)
      WHERE stored_count >= 10 AND markup > stored_ratio * 1.2)
UNION ALL SELECT 'v_em_upcoding_anomalies', count(*), count(DISTINCT rndrg_npi), 30 * count(*)
FROM ({EM_UPCODING_ANOMALIES})
UNION ALL SELECT 'v_provider_peer_benchmark', count(*), count(DISTINCT rndrg_npi),
                 coalesce(sum(benchmark_variance_risk_points), 0)::BIGINT
FROM ({PROVIDER_PEER_BENCHMARK})"""

STORED_VIEWS = f"""
WITH refreshed AS ({BENCHMARKS_FROM_STAR}),
all_providers AS (SELECT * EXCLUDE (is_new) FROM ({PROVIDER_INSERT_NEW})),
all_procedures AS (SELECT * EXCLUDE (is_new) FROM ({PROCEDURE_INSERT_NEW}))
SELECT 'stored' AS phase, * FROM ({_VIEW_TOTALS})
UNION ALL SELECT 'refreshed', * FROM (WITH stored_benchmarks AS (SELECT 0 AS benchmark_id, * FROM refreshed)
                                      FROM ({_VIEW_TOTALS}))
UNION ALL SELECT 'reloaded', * FROM (
    WITH stored_providers AS (FROM all_providers), stored_procedures AS (FROM all_procedures),
    stored_facts AS (SELECT 0 AS fact_id, * FROM ({RELOADED_FACTS_WITHOUT_IDS})),
    stored_benchmarks AS (SELECT 0 AS benchmark_id, * FROM ({BENCHMARKS_FROM_LINES}))
    FROM ({_VIEW_TOTALS}))
"""
