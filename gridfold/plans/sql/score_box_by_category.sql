WITH v AS (SELECT DISTINCT * FROM visit_reports),
s AS (SELECT upper(regexp_replace(site_code, '^\s+|\s+$', '', 'g')) AS code,
             nullif(lower(regexp_replace(regexp_replace(category, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS category FROM site_registry),
j AS (SELECT s.category, v.score FROM v JOIN s ON upper(regexp_replace(v.site_code, '^\s+|\s+$', '', 'g')) = s.code
      WHERE v.score IS NOT NULL AND NOT isnan(v.score)),
q AS (SELECT category, count(*) AS n, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
             quantile_cont(score, 0.75) AS q3 FROM j GROUP BY 1)
SELECT q.category, n, q1, median, q3,
       min(score) FILTER (WHERE score >= q1 - 1.5 * (q3 - q1)) AS lo_whisker,
       max(score) FILTER (WHERE score <= q3 + 1.5 * (q3 - q1)) AS hi_whisker,
       count(*) FILTER (WHERE score < q1 - 1.5 * (q3 - q1) OR score > q3 + 1.5 * (q3 - q1)) AS n_out
FROM q JOIN j ON q.category IS NOT DISTINCT FROM j.category GROUP BY q.category, n, q1, median, q3
