WITH v AS (SELECT upper(regexp_replace(site_code, '^\s+|\s+$', '', 'g')) AS site, report_id, ingested_at, submitted_at, score
           FROM (SELECT DISTINCT * FROM visit_reports) WHERE site_code IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))
SELECT site, report_id, ingested_at, submitted_at, score,
       count(*) OVER w AS run_count, avg(score) OVER w AS run_mean,
       avg(score) OVER (PARTITION BY site ORDER BY submitted_at, ingested_at, report_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll3,
       (SELECT avg(x.score) FROM v x WHERE x.site = v.site AND x.submitted_at > v.submitted_at - INTERVAL 7 DAY
                                      AND x.submitted_at <= v.submitted_at) AS roll7d
FROM v WINDOW w AS (PARTITION BY site ORDER BY submitted_at, ingested_at, report_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
