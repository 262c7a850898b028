-- Every closed cell of the fitted grid that holds each kept pickup.
WITH kept AS (
  SELECT tpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat
  FROM yellow_trips
  WHERE pickup_longitude >= -74.25 AND pickup_longitude <= -73.70
    AND pickup_latitude >= 40.50 AND pickup_latitude <= 40.90
    AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
),
fit AS (
  SELECT min(lon) AS x0, min(lat) AS y0, max(lon) AS max_lon, max(lat) AS max_lat,
         CAST(trunc((max(lon) - min(lon)) * 100) AS BIGINT) + 1 AS xc,
         CAST(trunc((max(lat) - min(lat)) * 100) AS BIGINT) + 1 AS yc
  FROM kept HAVING count(*) > 0
),
u AS (
  SELECT k.lon, k.lat, (k.lon - f.x0) * 100 AS u, (k.lat - f.y0) * 100 AS w, f.xc + 1 AS nx, f.yc + 1 AS ny
  FROM kept AS k CROSS JOIN fit AS f
)
SELECT u.lon, u.lat, CAST(i.i AS BIGINT) AS x, CAST(j.j AS BIGINT) AS y, CAST(i.i * u.ny + j.j AS BIGINT) AS cell_id
FROM u, LATERAL (SELECT range AS i FROM range(CAST(greatest(ceil(u.u) - 1, 0) AS BIGINT), CAST(least(floor(u.u), u.nx - 1) AS BIGINT) + 1)) AS i,
     LATERAL (SELECT range AS j FROM range(CAST(greatest(ceil(u.w) - 1, 0) AS BIGINT), CAST(least(floor(u.w), u.ny - 1) AS BIGINT) + 1)) AS j
