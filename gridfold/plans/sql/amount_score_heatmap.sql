WITH v AS (SELECT regexp_replace(amount, '\s|\$|USD|,', '', 'g') AS m, score FROM (SELECT DISTINCT * FROM visit_reports)),
t AS (SELECT CAST(m AS DOUBLE) AS a, score FROM v
      WHERE regexp_full_match(m, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND score IS NOT NULL AND NOT isnan(score))
SELECT CAST(floor(a / 100) AS INTEGER) AS xbin, CAST(least(floor(score / 10), 9) AS INTEGER) AS ybin, count(*) AS n
FROM t WHERE a >= 0 AND a < 1000 AND score >= 0 AND score <= 100 GROUP BY 1, 2
