WITH v AS (SELECT CAST(submitted_at AS DATE) AS day,
                  coalesce(nullif(lower(regexp_replace(regexp_replace(status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), ''), 'unknown') AS status,
                  CASE WHEN isnan(score) THEN NULL ELSE score END AS sc
           FROM (SELECT DISTINCT * FROM visit_reports)),
days AS (SELECT CAST(d AS DATE) AS day FROM range((SELECT min(day) FROM v), (SELECT max(day) FROM v) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
st AS (SELECT DISTINCT status FROM v),
c AS (SELECT day, status, count(*) AS n, avg(sc) AS m FROM v GROUP BY 1, 2)
SELECT days.day, st.status, coalesce(c.n, 0) AS n_rows, c.m AS mean_score
FROM days CROSS JOIN st LEFT JOIN c ON c.day = days.day AND c.status = st.status
