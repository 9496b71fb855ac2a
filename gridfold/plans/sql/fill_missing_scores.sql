WITH v AS (SELECT report_id, ingested_at, upper(regexp_replace(site_code, '^\s+|\s+$', '', 'g')) AS site,
                  CASE WHEN isnan(score) THEN NULL ELSE score END AS sc FROM visit_reports),
m AS (SELECT site, avg(sc) AS gm FROM v GROUP BY site)
SELECT v.report_id, v.ingested_at, v.site, coalesce(v.sc, m.gm, (SELECT avg(sc) FROM v)) AS score, v.sc IS NULL AS filled
FROM v LEFT JOIN m ON v.site IS NOT DISTINCT FROM m.site
