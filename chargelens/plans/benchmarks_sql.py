"""DuckDB reference queries for `chargelens.plans.benchmarks`."""

from chargelens.plans.common_sql import (
    PROVIDER_ATTRIBUTES,
    ELIGIBLE,
    FACTS,
    IS_ELIGIBLE,
    LINES,
    STORED_GROUPS,
    round_half_away,
)

_BENCHMARK_COLUMNS = f"""
specialty AS rndrg_prvdr_type, code AS hcpcs_cd,
{round_half_away("favg(submitted)", 4)} AS peer_avg_submitted_charge,
{round_half_away("favg(allowed)", 4)} AS peer_avg_allowed_amt,
{round_half_away("favg(payment)", 4)} AS peer_avg_payment_amt,
{round_half_away("favg(submitted / allowed)", 6)} AS peer_avg_markup_ratio,
count(*) AS peer_row_count"""

BENCHMARKS_FROM_LINES = f"""
WITH {LINES} SELECT {_BENCHMARK_COLUMNS} FROM lines WHERE {IS_ELIGIBLE} GROUP BY specialty, code
"""

BENCHMARKS_FROM_STAR = f"""
WITH {ELIGIBLE} SELECT {_BENCHMARK_COLUMNS} FROM eligible GROUP BY specialty, code
"""

PEER_STATS = f"""
WITH {FACTS}
SELECT specialty AS rndrg_prvdr_type, code AS hcpcs_cd, avg(allowed) AS peer_avg_allowed_amt,
       avg(payment) AS peer_avg_payment_amt, avg(services) AS peer_avg_services,
       count(*) AS peer_group_row_count
FROM facts WHERE has_provider AND allowed + payment + services IS NOT NULL GROUP BY ALL
"""

WEIGHTED_BENCHMARKS = f"""
WITH {ELIGIBLE}
SELECT specialty AS rndrg_prvdr_type, code AS hcpcs_cd, coalesce(place, 'UNKNOWN') AS place_of_srvc,
       count(*) AS lines, count(DISTINCT npi) AS providers, sum(services) AS total_services,
       avg(markup) AS plain_markup, sum(allowed * services) / sum(services) AS weighted_allowed,
       sum(submitted * services) / sum(allowed * services) AS weighted_markup,
       weighted_allowed / any_value(overall) AS place_index
FROM (SELECT *, sum(allowed * services) OVER same / sum(services) OVER same AS overall
      FROM eligible WHERE services > 0 WINDOW same AS (PARTITION BY specialty, code))
GROUP BY 1, 2, 3
"""

BENCHMARK_STALENESS = f"""
WITH {ELIGIBLE}, {STORED_GROUPS},
fresh AS (SELECT specialty, code, avg(markup) AS fresh_ratio, count(*) AS n FROM eligible GROUP BY ALL)
SELECT specialty AS rndrg_prvdr_type, code AS hcpcs_cd,
       CASE WHEN n IS NULL THEN 'stored_only' WHEN benchmark_id IS NULL THEN 'fresh_only'
            ELSE 'both' END AS presence,
       stored_ratio, stored_count, fresh_ratio, coalesce(n, 0) AS fresh_count,
       fresh_ratio / nullif(stored_ratio, 0) AS drift_factor
FROM stored_groups FULL JOIN fresh USING (specialty, code)
"""

BENCHMARK_DEFINITION_GAP = f"""
WITH {LINES},
attributed AS (
    SELECT *, first_value(specialty) OVER (PARTITION BY npi ORDER BY {PROVIDER_ATTRIBUTES}) AS single
    FROM lines),
members AS (
    SELECT code, specialty, single, submitted / allowed AS markup,
           unnest(list_distinct([specialty, single])) AS peer_group
    FROM attributed WHERE submitted IS NOT NULL AND allowed > 0)
SELECT peer_group AS rndrg_prvdr_type, code AS hcpcs_cd,
       count(*) FILTER (specialty = peer_group) AS line_count,
       avg(markup) FILTER (specialty = peer_group) AS line_markup,
       count(*) FILTER (single = peer_group) AS star_count,
       avg(markup) FILTER (single = peer_group) AS star_markup,
       count(*) FILTER (specialty IS DISTINCT FROM single) AS moved_lines
FROM members GROUP BY 1, 2 HAVING moved_lines > 0
"""
