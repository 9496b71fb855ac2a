WITH c AS (SELECT * FROM (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS o FROM registry_changes)
           WHERE o IN ('upsert', 'delete') QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY change_seq DESC) = 1)
SELECT site_id, site_code, site_name, category, region_code, lat, lon, opened_on, active, updated_at
FROM site_registry r WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.site_id = r.site_id)
UNION ALL
SELECT site_id, site_code, site_name, category, region_code, lat, lon, opened_on, active, changed_at FROM c WHERE o = 'upsert'
