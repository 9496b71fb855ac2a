WITH l AS (
  SELECT 'status' AS "column", nullif(lower(regexp_replace(regexp_replace(status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS value FROM visit_reports
  UNION ALL
  SELECT 'priority', nullif(lower(regexp_replace(regexp_replace(priority, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') FROM visit_reports
  UNION ALL
  SELECT 'source', nullif(lower(regexp_replace(regexp_replace(source, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') FROM visit_reports)
SELECT "column", value, count(*) AS n, count(*) / (SELECT count(*) FROM visit_reports) AS share FROM l GROUP BY 1, 2
