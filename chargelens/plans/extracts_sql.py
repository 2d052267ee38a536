"""DuckDB reference queries for `chargelens.plans.extracts`."""

from chargelens.plans.common_sql import (
    PROVIDER_ATTRIBUTES_ALIASED,
    LEGACY_LINES,
    LINES,
    STANDARD_LINES,
    number,
    text,
    parse_int,
)

_STANDARD_COLUMNS = f"""
npi AS rndrg_npi, {PROVIDER_ATTRIBUTES_ALIASED}, code AS hcpcs_cd, description AS hcpcs_desc,
zip AS rndrg_prvdr_zip5, state AS rndrg_prvdr_state_abrvtn, place AS place_of_srvc,
beneficiaries AS tot_benes, services AS tot_srvcs, submitted AS avg_srvc_smtd_chrg,
allowed AS avg_medcr_alwd_amt, payment AS avg_medcr_pymt_amt"""

CATALOG_PICK = """
WITH catalogs AS (
    SELECT catalog_id,
           json_extract(CASE WHEN json_valid(catalog_json) THEN catalog_json END, '$.dataset[*]') AS sets
    FROM catalog_docs),
datasets AS (
    SELECT catalog_id, dataset ->> 'title' AS title,
           json_extract(dataset, '$.distribution[*]') AS offers
    FROM (SELECT catalog_id, unnest(sets) AS dataset, generate_subscripts(sets, 1) AS place
          FROM catalogs)
    WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY catalog_id, title ORDER BY place) = 1),
picks AS (
    SELECT catalog_id, title, upper(offer ->> 'format') AS file_format,
           offer ->> 'downloadURL' AS download_url
    FROM (SELECT catalog_id, title, unnest(offers) AS offer, generate_subscripts(offers, 1) AS place
          FROM datasets)
    WHERE file_format IN ('ZIP', 'CSV') AND download_url <> ''
    QUALIFY row_number() OVER (PARTITION BY catalog_id, title ORDER BY file_format DESC, place) = 1)
SELECT catalog_id, title, file_format, download_url
FROM datasets LEFT JOIN picks USING (catalog_id, title)
"""

STANDARDIZE_LINES = (
    f"WITH {STANDARD_LINES} SELECT {_STANDARD_COLUMNS} FROM standard_lines"
)

STANDARDIZE_LEGACY_LINES = f"""
WITH {LEGACY_LINES} SELECT {_STANDARD_COLUMNS} FROM legacy_lines WHERE state IN ('FL', 'GA')
"""

REJECTED_LINES = f"""
SELECT rndrng_npi, hcpcs_cd, rndrng_prvdr_zip5, rndrng_prvdr_state_abrvtn,
       tot_benes, tot_srvcs, avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt,
       list_filter([
           CASE WHEN {text("rndrng_npi")} IS NULL THEN 'missing_npi' END,
           CASE WHEN {text("hcpcs_cd")} IS NULL THEN 'missing_code' END,
           CASE WHEN {text("rndrng_prvdr_zip5")} IS NULL THEN 'missing_zip' END,
           CASE WHEN {text("rndrng_prvdr_state_abrvtn")} IS NULL THEN 'missing_state' END,
           CASE WHEN {text("tot_benes")} IS NOT NULL AND {parse_int("tot_benes")} IS NULL
                THEN 'bad_beneficiaries' END,
           CASE WHEN {text("tot_srvcs")} IS NOT NULL AND {number("tot_srvcs")} IS NULL
                THEN 'bad_services' END,
           CASE WHEN {text("avg_sbmtd_chrg")} IS NOT NULL AND {number("avg_sbmtd_chrg")} IS NULL
                THEN 'bad_submitted' END,
           CASE WHEN {text("avg_mdcr_alowd_amt")} IS NOT NULL
                 AND {number("avg_mdcr_alowd_amt")} IS NULL THEN 'bad_allowed' END,
           CASE WHEN {text("avg_mdcr_pymt_amt")} IS NOT NULL
                 AND {number("avg_mdcr_pymt_amt")} IS NULL THEN 'bad_payment' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM service_lines_raw WHERE len(reasons) > 0
"""

RAW_COLUMN_PROFILE = f"""
WITH texts AS (SELECT * EXCLUDE (published_at, received_at) FROM service_lines_raw),
cells AS (
    SELECT column_name, cell, {text("cell")} AS filled,
           count(filled) OVER (PARTITION BY column_name, filled) AS alike
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_name,
       count(alike) - count(cell) AS null_rows,
       count(cell) - count(filled) AS blank_rows,
       count(filled) AS filled_rows,
       count(*) FILTER (filled <> cell) AS padded_rows,
       count(DISTINCT filled) AS distinct_values,
       max(length(filled))::INT AS max_length,
       first(filled ORDER BY alike DESC, filled) AS top_value,
       coalesce(max(alike), 0) AS top_rows
FROM (DESCRIBE service_lines_raw) LEFT JOIN cells USING (column_name)
WHERE column_type = 'VARCHAR' GROUP BY column_name
"""

DIMENSION_CONFLICTS = f"""
WITH {LINES},
claims(attribute, key_value, claim) AS (
    SELECT 'last_name', npi, last_name FROM lines
    UNION ALL SELECT 'first_name', npi, first_name FROM lines
    UNION ALL SELECT 'credential', npi, credential FROM lines
    UNION ALL SELECT 'specialty', npi, specialty FROM lines
    UNION ALL SELECT 'description', code, description FROM lines
    UNION ALL SELECT 'state', zip, state FROM lines)
SELECT attribute, key_value, count(*) AS distinct_values, sum(n)::BIGINT AS lines,
       first(claim ORDER BY n DESC, claim) AS top_value, max(n) AS top_lines
FROM (SELECT *, count(*) AS n FROM claims WHERE claim IS NOT NULL GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1
"""
