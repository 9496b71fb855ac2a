WITH v AS (SELECT DISTINCT * FROM visit_reports),
s AS (SELECT upper(regexp_replace(site_code, '^\s+|\s+$', '', 'g')) AS code,
             upper(regexp_replace(region_code, '^\s+|\s+$', '', 'g')) AS region FROM site_registry),
c AS (SELECT s.region, CAST(date_trunc('month', v.submitted_at) AS DATE) AS month, count(*) AS n_rows
      FROM v JOIN s ON upper(regexp_replace(v.site_code, '^\s+|\s+$', '', 'g')) = s.code GROUP BY 1, 2)
SELECT region, month, n_rows, lag(n_rows) OVER w AS prev, n_rows - lag(n_rows) OVER w AS diff,
       (n_rows - lag(n_rows) OVER w) / lag(n_rows) OVER w AS pct
FROM c WINDOW w AS (PARTITION BY region ORDER BY month)
