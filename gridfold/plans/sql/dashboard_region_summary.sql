WITH v AS (SELECT DISTINCT * FROM visit_reports
           WHERE submitted_at >= TIMESTAMP '2025-03-01' AND submitted_at < TIMESTAMP '2026-03-01'),
s AS (SELECT upper(regexp_replace(site_code, '^\s+|\s+$', '', 'g')) AS code, site_id,
             upper(regexp_replace(region_code, '^\s+|\s+$', '', 'g')) AS region FROM site_registry),
j AS (SELECT v.*, s.site_id, s.region FROM v JOIN s ON upper(regexp_replace(v.site_code, '^\s+|\s+$', '', 'g')) = s.code)
SELECT region, CAST(date_trunc('month', submitted_at) AS DATE) AS month, count(*) AS n_rows,
       count(DISTINCT report_id) AS n_reports, count(DISTINCT site_id) AS n_sites,
       avg(CASE WHEN isnan(score) THEN NULL ELSE score END) AS mean_score,
       CAST(sum(CASE WHEN regexp_full_match(regexp_replace(amount, '\s|\$|USD|,', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                     THEN CAST(regexp_replace(amount, '\s|\$|USD|,', '', 'g') AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS spend
FROM j WHERE region IN ('R03', 'R09') GROUP BY 1, 2
