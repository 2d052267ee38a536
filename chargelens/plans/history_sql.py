"""DuckDB SQL equivalents of the jobs in `chargelens.plans.history`."""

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

PROVIDER_HISTORY = f"""
WITH {LINES}, {LEGACY_LINES},
appearances AS (
    SELECT * FROM (
        SELECT 1 AS from_release, npi, {PROVIDER_ATTRIBUTES} FROM legacy_lines
        UNION ALL SELECT 2, {text("COLUMNS(*)")} FROM stored_providers
        UNION ALL SELECT 3, npi, {PROVIDER_ATTRIBUTES} FROM lines)
    WHERE npi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY npi, from_release ORDER BY {PROVIDER_ATTRIBUTES}) = 1),
changes AS (
    SELECT * FROM appearances
    QUALIFY [{PROVIDER_ATTRIBUTES}] IS DISTINCT FROM
            lag([{PROVIDER_ATTRIBUTES}]) OVER (PARTITION BY npi ORDER BY from_release))
SELECT npi AS rndrg_npi, from_release, {PROVIDER_ATTRIBUTES_ALIASED},
       lead(from_release) OVER (PARTITION BY npi ORDER BY from_release) AS to_release,
       to_release IS NULL AS is_current
FROM changes
"""

RELEASE_COMPARISON = f"""
WITH {LINES}, {FACTS},
earlier AS (
    SELECT npi, code, count(*) AS n, sum(services) AS volume, avg(submitted) AS charge
    FROM facts GROUP BY ALL),
later AS (
    SELECT npi, code, count(*) AS n, sum(services) AS volume, avg(submitted) AS charge
    FROM lines GROUP BY ALL)
SELECT npi AS rndrg_npi, code AS hcpcs_cd,
       CASE WHEN earlier.n IS NULL THEN 'added' WHEN later.n IS NULL THEN 'removed'
            ELSE 'both' END AS presence,
       coalesce(earlier.n, 0) AS lines_before, coalesce(later.n, 0) AS lines_after,
       coalesce(earlier.volume, 0) AS services_before, coalesce(later.volume, 0) AS services_after,
       earlier.charge AS submitted_before, later.charge AS submitted_after,
       if(earlier.charge > 0, later.charge / earlier.charge, NULL) AS charge_factor
FROM earlier FULL JOIN later USING (npi, code)
"""

REPEAT_OUTLIERS = f"""
WITH {LINES}, {LEGACY_LINES}, {FACTS},
flags AS (
    SELECT edition, npi, code, submitted / allowed AS markup
    FROM (SELECT 'legacy' AS edition, * FROM legacy_lines
          UNION ALL BY NAME SELECT 'stored' AS edition, * FROM facts
          UNION ALL BY NAME SELECT 'latest' AS edition, * FROM lines)
    WHERE {IS_ELIGIBLE} WINDOW same AS (PARTITION BY edition, specialty, code)
    QUALIFY count(*) OVER same >= 10 AND markup > 1.2 * {round_half_away("avg(markup) OVER same", 6)})
SELECT npi AS rndrg_npi, code AS hcpcs_cd, bool_or(edition = 'legacy') AS in_legacy,
       bool_or(edition = 'stored') AS in_stored, bool_or(edition = 'latest') AS in_latest,
       count(DISTINCT edition)::INT AS releases_flagged, max(markup) AS max_markup
FROM flags GROUP BY npi, code HAVING releases_flagged >= 2
"""
