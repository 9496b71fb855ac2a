WITH v AS (SELECT DISTINCT * FROM visit_reports),
t AS (SELECT report_id, ingested_at, upper(regexp_replace(site_code, '^\s+|\s+$', '', 'g')) AS site, submitted_at, score,
             CASE WHEN isnan(score) THEN NULL ELSE score END AS sc FROM v)
SELECT report_id, ingested_at, site, submitted_at,
       CASE WHEN site IS NULL THEN score
            ELSE coalesce(sc, last_value(sc IGNORE NULLS) OVER (PARTITION BY site ORDER BY submitted_at, ingested_at, report_id, sc IS NULL
                                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS score
FROM t
