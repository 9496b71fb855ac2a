WITH v AS (SELECT upper(regexp_replace(site_code, '^\s+|\s+$', '', 'g')) AS site, report_id, ingested_at, score
           FROM (SELECT DISTINCT * FROM visit_reports) WHERE site_code IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
w AS (SELECT *, avg(score) OVER (PARTITION BY site) AS m, stddev_samp(score) OVER (PARTITION BY site) AS sd,
             count(*) OVER (PARTITION BY site) AS n FROM v)
SELECT site, report_id, ingested_at, score, CASE WHEN n >= 2 AND sd <> 0 THEN (score - m) / sd END AS z FROM w
