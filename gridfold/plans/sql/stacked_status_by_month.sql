WITH v AS (SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS x,
                  coalesce(nullif(lower(regexp_replace(regexp_replace(status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), ''), 'unknown') AS series
           FROM (SELECT DISTINCT * FROM visit_reports)),
c AS (SELECT x, series, count(*) AS value FROM v GROUP BY 1, 2),
y AS (SELECT x, series, value, coalesce(sum(value) OVER (PARTITION BY x ORDER BY series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS y0,
             sum(value) OVER (PARTITION BY x) AS t FROM c)
SELECT x, series, value, CAST(y0 AS BIGINT) AS y0, CAST(y0 + value AS BIGINT) AS y1, y0 / t AS s0, (y0 + value) / t AS s1 FROM y
