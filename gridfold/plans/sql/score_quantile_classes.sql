WITH v AS (SELECT report_id, ingested_at, score FROM (SELECT DISTINCT * FROM visit_reports) WHERE score IS NOT NULL AND NOT isnan(score)),
q AS (SELECT quantile_cont(score, 0.25) AS c1, quantile_cont(score, 0.5) AS c2, quantile_cont(score, 0.75) AS c3 FROM v)
SELECT report_id, ingested_at, score,
       CASE WHEN score <= c1 THEN 1 WHEN score <= c2 THEN 2 WHEN score <= c3 THEN 3 ELSE 4 END AS class
FROM v, q
