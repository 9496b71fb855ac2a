WITH v AS (SELECT DISTINCT * FROM visit_reports),
p AS (SELECT *, CASE WHEN submitted_at >= TIMESTAMP '2026-01-01' AND submitted_at < TIMESTAMP '2026-04-01' THEN 'c'
                     WHEN submitted_at >= TIMESTAMP '2025-10-01' AND submitted_at < TIMESTAMP '2026-01-01' THEN 'p' END AS per
      FROM v),
m AS (
  SELECT 'reports' AS metric, CAST(count(DISTINCT CASE WHEN per = 'c' THEN report_id END) AS DOUBLE) AS current,
         CAST(count(DISTINCT CASE WHEN per = 'p' THEN report_id END) AS DOUBLE) AS previous FROM p
  UNION ALL
  SELECT 'sites', CAST(count(DISTINCT CASE WHEN per = 'c' THEN upper(regexp_replace(site_code, '^\s+|\s+$', '', 'g')) END) AS DOUBLE),
         CAST(count(DISTINCT CASE WHEN per = 'p' THEN upper(regexp_replace(site_code, '^\s+|\s+$', '', 'g')) END) AS DOUBLE) FROM p
  UNION ALL
  SELECT 'mean_score', avg(CASE WHEN per = 'c' AND NOT isnan(score) THEN score END),
         avg(CASE WHEN per = 'p' AND NOT isnan(score) THEN score END) FROM p)
SELECT metric, current, previous, current - previous AS delta,
       CASE WHEN previous <> 0 THEN (current - previous) / previous END AS pct FROM m
