-- Regions removed, added, or with changed day cells between the raw and the edited recovered series.
WITH r AS (SELECT DISTINCT * EXCLUDE (lat, lon) FROM recovered_global),
     e AS (SELECT DISTINCT * EXCLUDE (lat, lon) FROM recovered_global_edit),
     rc AS (SELECT province_state, country_region, name, value FROM r UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))),
     ec AS (SELECT province_state, country_region, name, value FROM e UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))))
SELECT province_state AS province, country_region AS country, 'removed' AS status, CAST(NULL AS INTEGER) AS changed_days
FROM r WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.province_state IS NOT DISTINCT FROM r.province_state
                                          AND e.country_region IS NOT DISTINCT FROM r.country_region)
UNION ALL
SELECT province_state, country_region, 'added', CAST(NULL AS INTEGER)
FROM e WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.province_state IS NOT DISTINCT FROM e.province_state
                                          AND r.country_region IS NOT DISTINCT FROM e.country_region)
UNION ALL
SELECT rc.province_state, rc.country_region, 'changed', CAST(count(*) AS INTEGER)
FROM rc JOIN ec ON rc.province_state IS NOT DISTINCT FROM ec.province_state
               AND rc.country_region IS NOT DISTINCT FROM ec.country_region AND rc.name = ec.name
WHERE rc.value IS DISTINCT FROM ec.value
GROUP BY rc.province_state, rc.country_region
