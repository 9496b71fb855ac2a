WITH s AS (SELECT * FROM site_registry WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
z AS (SELECT s.*, zoom, pow(2, zoom) AS n, least(greatest(lat, -85.0511), 85.0511) AS la FROM s CROSS JOIN range(0, 11) t(zoom)),
t AS (SELECT *, CAST(least(greatest(floor((lon + 180) / 360 * n), 0), n - 1) AS INTEGER) AS x,
              CAST(least(greatest(floor((1 - asinh(tan(radians(la))) / pi()) / 2 * n), 0), n - 1) AS INTEGER) AS y FROM z)
SELECT CAST(zoom AS INTEGER) AS zoom, x, y, count(*) AS n_sites,
       count(*) FILTER (WHERE lower(regexp_replace(active, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', 'true', '1')) AS weight,
       avg(lat) AS lat, avg(lon) AS lon, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM t GROUP BY 1, 2, 3
