WITH v AS (SELECT coalesce(nullif(lower(regexp_replace(regexp_replace(status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), ''), 'unknown') AS s,
                  coalesce(nullif(lower(regexp_replace(regexp_replace(priority, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), ''), 'unknown') AS p
           FROM (SELECT DISTINCT * FROM visit_reports)),
g AS (SELECT s, p FROM v UNION ALL SELECT 'All', p FROM v)
SELECT s AS status, count(*) FILTER (WHERE p = 'low') AS low, count(*) FILTER (WHERE p = 'medium') AS medium,
       count(*) FILTER (WHERE p = 'high') AS high, count(*) FILTER (WHERE p = 'urgent') AS urgent,
       count(*) FILTER (WHERE p = 'unknown') AS unknown, count(*) AS "All"
FROM g GROUP BY 1
