"""DuckDB SQL equivalents of `chargelens.plans.reporting`, excluding free-text output."""

from chargelens.plans.common_sql import (
    PROVIDER_ATTRIBUTES,
    IS_ELIGIBLE,
    LINES,
    SCORED,
    ANOMALY_SORT_ORDER,
    to_latin1,
    round_half_away,
)

AUDIT_END_TO_END = f"""
WITH {LINES},
attributed AS (
    SELECT npi, code, submitted, allowed,
           first_value(specialty) OVER (PARTITION BY npi ORDER BY {PROVIDER_ATTRIBUTES}) AS specialty
    FROM lines WHERE state IN ('FL', 'GA')),
flags AS (
    SELECT *, {round_half_away("submitted / allowed", 2)} AS shown_markup, count(*) OVER same AS peers,
           {round_half_away("avg(submitted / allowed) OVER same", 6)} AS baseline
    FROM attributed WHERE {IS_ELIGIBLE} WINDOW same AS (PARTITION BY specialty, code)
    QUALIFY peers >= 10 AND submitted / allowed > baseline * 1.2)
SELECT row_number() OVER (ORDER BY shown_markup DESC, npi, code, submitted, allowed)::INT AS memo_rank,
       printf('FL-GA-2026-03-04-305PM-%02d', memo_rank) AS memo_name, npi AS rndrg_npi,
       specialty AS rndrg_prvdr_type, code AS hcpcs_cd, shown_markup AS provider_markup_ratio,
       {round_half_away("baseline", 2)} AS peer_group_markup_baseline, peers AS peer_group_row_count
FROM flags QUALIFY memo_rank <= 10
"""

MEMOS_WITHOUT_TEXT = f"""
WITH {SCORED}
SELECT row_number() OVER (ORDER BY {ANOMALY_SORT_ORDER})::INT AS memo_rank,
       printf('STATE-UNK-2026-03-04-305PM-%02d', memo_rank) AS memo_name, fact_id, npi AS rndrg_npi,
       code AS hcpcs_cd, shown_markup AS provider_markup_ratio,
       shown_baseline AS peer_group_markup_baseline, peers AS peer_group_row_count
FROM scored WHERE flagged QUALIFY memo_rank <= 10
"""

MEMO_NAMES = f"""
WITH {SCORED}
SELECT fact_id,
       printf('STATE-UNK-2026-03-04-305PM-%02d', row_number() OVER (ORDER BY {ANOMALY_SORT_ORDER})) AS memo_name
FROM scored WHERE flagged
"""

WORKLIST_WITHOUT_SUMMARIES = f"""
WITH {SCORED}
SELECT fact_id, row_number() OVER (ORDER BY {ANOMALY_SORT_ORDER}) AS anomaly_rank,
       count(*) OVER () AS anomaly_total, shown_markup AS provider_markup_ratio,
       printf('STATE-UNK-2026-03-04-1205AM-%02d', anomaly_rank) AS memo_name
FROM scored WHERE flagged
"""

NARRATIVE_FIGURES = f"""
WITH {SCORED}
SELECT fact_id, printf('%.2fx', shown_markup) AS markup_text,
       printf('%.2fx', shown_baseline) AS baseline_text, 'benchmark' AS narrative_source,
       false AS ai_requested, false AS ai_attempted, false AS ai_success, 'N/A' AS model
FROM scored WHERE flagged
"""

MEMO_FIELDS_WITHOUT_LABELS = f"""
WITH {SCORED},
laid_out AS (
    SELECT fact_id, unnest(range(1, 11))::INT AS field_no, unnest([
        npi, coalesce(nullif(trim(concat_ws(' ', first_name, last_name), ' '), ''), 'N/A'),
        specialty, code, format('${{:,.2f}}', submitted), format('${{:,.2f}}', allowed),
        printf('%.2fx', shown_markup), printf('%.2fx', shown_baseline),
        format('{{:,}} service lines', peers), '35 / 35']) AS shown
    FROM scored WHERE flagged)
SELECT fact_id, field_no,
       CASE WHEN field_no <= 4 THEN 'provider' WHEN field_no <= 9 THEN 'metrics' ELSE 'risk' END
           AS section,
       {to_latin1("shown")} AS field_value
FROM laid_out
"""

AUDIT_CONTEXT = f"""
WITH {SCORED}
SELECT fact_id,
       struct_pack(npi, first_name, last_name_or_org := last_name, specialty) AS provider,
       struct_pack(hcpcs_code := code) AS procedure,
       struct_pack(avg_submitted_charge_usd := submitted, avg_medicare_allowed_amt_usd := allowed,
                   provider_markup_ratio := shown_markup, peer_group_markup_baseline := shown_baseline,
                   peer_group_size_service_lines := peers) AS billing_metrics,
       struct_pack(elasticity_risk_points := 35, risk_tier := 'HIGH') AS risk_assessment
FROM scored WHERE flagged
"""

LATIN1_TEXT = f"""
WITH texts(source_kind, source_key, original) AS (
    SELECT 'provider', rndrg_npi,
           coalesce(rndrg_prvdr_first_name || ' ' || rndrg_prvdr_last_org_name,
                    rndrg_prvdr_first_name, rndrg_prvdr_last_org_name)
    FROM stored_providers
    UNION ALL SELECT 'procedure', hcpcs_cd, hcpcs_desc FROM stored_procedures)
SELECT source_kind, source_key, {to_latin1("original")} AS safe_text,
       coalesce(length(replace(original, '?', '')) - length(replace(safe_text, '?', '')), 0)::INT
           AS lost_chars
FROM texts
"""

RECORDED_PROVENANCE = f"""
WITH {SCORED},
latest AS (
    SELECT rndrg_npi AS npi, hcpcs_cd AS code, model,
           error_message IS NULL AND regexp_matches(reply_text, '[^ \\t\\r\\n]') AS has_draft
    FROM model_replies WHERE model = 'drafter-2'
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY npi, code))
SELECT fact_id, npi AS rndrg_npi, if(has_draft, 'ai', 'benchmark') AS narrative_source,
       true AS ai_requested, model IS NOT NULL AS ai_attempted, has_draft IS TRUE AS ai_success,
       coalesce(model, 'N/A') AS model
FROM scored LEFT JOIN latest USING (npi, code) WHERE flagged
"""
