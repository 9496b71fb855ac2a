WITH v AS (SELECT DISTINCT * FROM visit_reports),
s AS (SELECT upper(regexp_replace(site_code, '^\s+|\s+$', '', 'g')) AS code, site_id,
             upper(regexp_replace(region_code, '^\s+|\s+$', '', 'g')) AS region FROM site_registry),
c AS (SELECT s.site_id, s.region, count(*) AS n_rows FROM v JOIN s ON upper(regexp_replace(v.site_code, '^\s+|\s+$', '', 'g')) = s.code GROUP BY 1, 2)
SELECT site_id, region, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY region) AS share FROM c
