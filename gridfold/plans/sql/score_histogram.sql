WITH v AS (SELECT coalesce(nullif(lower(regexp_replace(regexp_replace(status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), ''), 'unknown') AS status, score
           FROM (SELECT DISTINCT * FROM visit_reports) WHERE score >= 0 AND score <= 100 AND NOT isnan(score)),
b AS (SELECT status, CAST(least(floor(score / 5), 19) AS INTEGER) AS bin FROM v)
SELECT status, bin, bin * 5.0 AS lo, bin * 5.0 + 5.0 AS hi, count(*) AS n FROM b GROUP BY 1, 2
