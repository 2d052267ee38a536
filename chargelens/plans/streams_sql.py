"""DuckDB SQL batch queries that reproduce the final results of `chargelens.plans.streams`."""

from chargelens.plans.benchmarks_sql import BENCHMARKS_FROM_LINES
from chargelens.plans.common_sql import (
    PROVIDER_ATTRIBUTES,
    PROVIDER_ATTRIBUTES_ALIASED,
    HAS_KEYS,
    IS_VISIT,
    LINES,
    STANDARD_LINES,
    STORED_GROUPS,
)

STREAM_BENCHMARKS = BENCHMARKS_FROM_LINES

STREAM_LINE_INGEST = f"""
WITH {STANDARD_LINES}
SELECT received_at::DATE AS received_day, if({HAS_KEYS}, 'accepted', 'rejected') AS outcome,
       count(*) AS lines, coalesce(sum(services), 0) AS total_services
FROM standard_lines GROUP BY 1, 2
"""

STREAM_RESEND_DEDUP = """
SELECT rndrng_npi, hcpcs_cd, rndrng_prvdr_zip5, place_of_srvc, tot_srvcs, avg_sbmtd_chrg,
       published_at::DATE AS published_day
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM service_lines_raw)
"""

STREAM_PROVIDER_INSERT = f"""
WITH {LINES}
SELECT npi AS rndrg_npi, {PROVIDER_ATTRIBUTES_ALIASED}, received_at::DATE AS first_seen_day
FROM lines WHERE npi NOT IN (SELECT stored_providers.rndrg_npi FROM stored_providers)
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY received_at, {PROVIDER_ATTRIBUTES}) = 1
"""

STREAM_LATEST_LINES = f"""
WITH {LINES}
SELECT npi AS rndrg_npi, code AS hcpcs_cd, zip AS rndrg_prvdr_zip5, place AS place_of_srvc,
       services AS tot_srvcs, submitted AS avg_srvc_smtd_chrg, allowed AS avg_medcr_alwd_amt,
       payment AS avg_medcr_pymt_amt, count(*) OVER same AS rows_seen
FROM lines WINDOW same AS (PARTITION BY npi, code, zip, place)
QUALIFY row_number() OVER (same ORDER BY published_at DESC, received_at DESC, submitted DESC,
                           allowed DESC, payment DESC, services DESC) = 1
"""

STREAM_MARKUP_ALERTS = f"""
WITH {LINES}, {STORED_GROUPS},
attributed AS (
    SELECT lines.* REPLACE (if(rndrg_npi IS NULL, specialty, rndrg_prvdr_type) AS specialty)
    FROM lines LEFT JOIN stored_providers ON npi = rndrg_npi)
SELECT npi AS rndrg_npi, specialty AS rndrg_prvdr_type, code AS hcpcs_cd,
       received_at::DATE AS received_day, submitted / allowed AS markup,
       stored_ratio AS peer_avg_markup_ratio, stored_count AS peer_row_count,
       35 AS elasticity_risk_points
FROM attributed JOIN stored_groups USING (specialty, code)
WHERE allowed > 0 AND stored_count >= 10 AND markup > stored_ratio * 1.2
"""

STREAM_UPCODING_MONITOR = f"""
WITH {LINES},
day_ends AS (
    SELECT npi, received_at::DATE AS arrival,
           coalesce(sum(services) FILTER (code = '99215') OVER so_far, 0) AS highest,
           coalesce(sum(services) OVER so_far, 0) AS visits,
           visits >= 50 AND 2 * highest > visits AS fires
    FROM lines WHERE {IS_VISIT} WINDOW so_far AS (PARTITION BY npi ORDER BY arrival))
SELECT npi AS rndrg_npi, min(arrival) FILTER (fires) AS first_flagged_day,
       arg_max(highest, arrival) AS volume_level_5, arg_max(visits, arrival) AS total_em_volume,
       arg_max(fires, arrival) AS still_flagged
FROM day_ends GROUP BY npi HAVING bool_or(fires)
"""

STREAM_DAILY_INTAKE = f"""
WITH {STANDARD_LINES},
timed AS (
    SELECT *, coalesce(published_at, received_at) AS issued,
           (epoch_us(received_at) - epoch_us(issued)) / 1e6 AS delay
    FROM standard_lines)
SELECT issued::DATE AS published_day, coalesce(timed.state, 'UNKNOWN') AS state, count(*) AS lines,
       count(*) FILTER (delay > 86400) AS late_lines,
       count(*) FILTER (NOT ({HAS_KEYS})) AS keyless_lines,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM timed GROUP BY 1, 2
"""
