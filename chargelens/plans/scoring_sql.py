"""DuckDB SQL equivalents of `chargelens.plans.scoring`."""

from chargelens.plans.benchmarks_sql import PEER_STATS
from chargelens.plans.common_sql import (
    ELIGIBLE,
    FACTS,
    IS_VISIT,
    SCORED,
    STORED_GROUPS,
    round_half_away,
)

_PROVIDER_COLUMNS = """
npi AS rndrg_npi, last_name AS rndrg_prvdr_last_org_name, first_name AS rndrg_prvdr_first_name,
specialty AS rndrg_prvdr_type"""
_LINE_COLUMNS = (
    "fact_id, npi AS rndrg_npi, specialty AS rndrg_prvdr_type, code AS hcpcs_cd, markup"
)

BILLING_ELASTICITY_ANOMALIES = f"""
WITH {SCORED}
SELECT fact_id, {_PROVIDER_COLUMNS}, code AS hcpcs_cd, submitted AS avg_srvc_smtd_chrg,
       allowed AS avg_medcr_alwd_amt, shown_markup AS provider_markup_ratio,
       shown_baseline AS peer_group_markup_baseline, peers AS peer_group_row_count,
       35 AS elasticity_risk_points
FROM scored WHERE flagged
"""

EM_DISTRIBUTION = f"""
WITH {FACTS},
visits AS (
    SELECT npi, specialty, right(code, 1)::INT AS tier, coalesce(services, 0) AS n
    FROM facts WHERE {IS_VISIT}),
norms AS (
    SELECT specialty, sum(n * tier) / sum(n) AS norm FROM visits GROUP BY ALL HAVING sum(n) > 0)
SELECT npi AS rndrg_npi, specialty AS rndrg_prvdr_type,
       sum(if(tier = 1, n, 0)) AS volume_level_1, sum(if(tier = 2, n, 0)) AS volume_level_2,
       sum(if(tier = 3, n, 0)) AS volume_level_3, sum(if(tier = 4, n, 0)) AS volume_level_4,
       sum(if(tier = 5, n, 0)) AS volume_level_5, sum(n) AS total_em_volume,
       if(sum(n) > 0, sum(n * tier) / sum(n), NULL) AS mean_level,
       any_value(norm) AS specialty_mean_level
FROM visits LEFT JOIN norms USING (specialty) GROUP BY npi, specialty
"""

EM_UPCODING_ANOMALIES = f"""
SELECT stored_providers.* EXCLUDE (rndrg_prvdr_crdntl), volume_level_5, total_em_volume,
       {round_half_away("100 * volume_level_5 / total_em_volume", 2)} AS level_5_utilization_share,
       30 AS upcoding_risk_points
FROM stored_providers JOIN ({EM_DISTRIBUTION}) USING (rndrg_npi)
WHERE total_em_volume >= 50 AND 2 * volume_level_5 > total_em_volume
"""

PROVIDER_PEER_BENCHMARK = f"""
WITH compared AS (
    SELECT *, avg_medcr_alwd_amt - peer_avg_allowed_amt AS over_allowed,
           avg_medcr_pymt_amt - peer_avg_payment_amt AS over_paid,
           over_allowed / nullif(peer_avg_allowed_amt, 0) AS allowed_share,
           over_paid / nullif(peer_avg_payment_amt, 0) AS paid_share
    FROM stored_facts NATURAL JOIN stored_providers NATURAL JOIN stored_procedures
    NATURAL JOIN ({PEER_STATS}))
SELECT fact_id, rndrg_npi, rndrg_prvdr_last_org_name, rndrg_prvdr_first_name, rndrg_prvdr_type,
       hcpcs_cd, hcpcs_desc, place_of_srvc, tot_srvcs, avg_medcr_alwd_amt, avg_medcr_pymt_amt,
       COLUMNS('^peer_'),
       {round_half_away("over_allowed", 2)} AS allowed_amt_delta_vs_peer,
       {round_half_away("over_paid", 2)} AS payment_amt_delta_vs_peer,
       {round_half_away("100 * allowed_share", 2)} AS allowed_amt_pct_vs_peer,
       {round_half_away("100 * paid_share", 2)} AS payment_amt_pct_vs_peer,
       if(peer_group_row_count >= 20 AND peer_avg_allowed_amt > 0 AND allowed_share >= 0.25,
          if(allowed_share >= 0.4, 40, 20), 0) AS benchmark_variance_risk_points
FROM compared
"""

PEER_PERCENTILE_RANKS = f"""
WITH {ELIGIBLE}
SELECT fact_id, specialty AS rndrg_prvdr_type, code AS hcpcs_cd, markup AS markup_ratio,
       count(*) OVER same AS peer_count, rank() OVER (same ORDER BY markup DESC) AS markup_rank,
       100.0::DOUBLE * count(*) OVER (same ORDER BY markup) / peer_count AS percentile
FROM eligible WINDOW same AS (PARTITION BY specialty, code)
"""

ROBUST_MARKUP_OUTLIERS = f"""
WITH {ELIGIBLE},
centred AS (SELECT *, median(markup) OVER (PARTITION BY specialty, code) AS peer_median FROM eligible)
SELECT {_LINE_COLUMNS}, peer_median, median(abs(markup - peer_median)) OVER same AS peer_mad,
       0.6745 * (markup - peer_median) / peer_mad AS robust_z, count(*) OVER same AS peer_count
FROM centred WINDOW same AS (PARTITION BY specialty, code)
QUALIFY peer_count >= 10 AND peer_mad > 0 AND robust_z > 3.5
"""

MARKUP_AGAINST_OTHER_PROVIDERS = f"""
WITH {SCORED}
SELECT {_LINE_COLUMNS}, avg(markup) OVER rest AS others_baseline, count(*) OVER rest AS other_lines,
       NOT flagged AS masked
FROM scored
WINDOW rest AS (PARTITION BY specialty, code ORDER BY npi
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
QUALIFY other_lines >= 10 AND markup > others_baseline * 1.2
"""

THRESHOLD_SWEEP = f"""
WITH {SCORED},
margins(margin_pct, factor) AS (VALUES (10, 1.1), (20, 1.2), (40, 1.4), (60, 1.6), (100, 2.0)),
settings AS (SELECT *, unnest([5, 10, 20, 50]) AS min_peers FROM margins)
SELECT margin_pct, min_peers, count(fact_id) AS flagged_lines,
       count(DISTINCT npi) AS flagged_providers,
       count(DISTINCT (specialty, code)) FILTER (fact_id IS NOT NULL) AS flagged_groups
FROM settings LEFT JOIN scored ON peers >= min_peers AND markup > baseline * factor GROUP BY 1, 2
"""

FLAG_CHANGES_AFTER_REFRESH = f"""
WITH {SCORED}, {STORED_GROUPS}
SELECT {_LINE_COLUMNS}, stored_ratio AS stored_baseline, baseline AS fresh_baseline,
       if(flagged, 'raised', 'cleared') AS flag_change
FROM scored LEFT JOIN stored_groups USING (specialty, code)
WHERE flagged <> coalesce(stored_count >= 10 AND markup > stored_ratio * 1.2, false)
"""

SCOPE_SENSITIVITY = f"""
WITH {SCORED}
SELECT fact_id, state, markup, baseline AS national_baseline, peers AS national_peers,
       {round_half_away("avg(markup) OVER nearby", 6)} AS state_baseline,
       count(*) OVER nearby AS state_peers, if(flagged, 'national', 'state') AS flagged_in
FROM scored WHERE state IS NOT NULL WINDOW nearby AS (PARTITION BY state, specialty, code)
QUALIFY flagged <> (state_peers >= 10 AND markup > state_baseline * 1.2)
"""
