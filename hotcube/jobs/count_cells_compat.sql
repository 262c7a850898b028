-- Count cube on the fitted grid with first-closed-cell binning.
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
fcells AS (
  SELECT k.ts, k.lon, k.lat,
    CAST(greatest(ceil((k.lon - f.x0) * 100) - 1, 0) AS BIGINT) AS x,
    CAST(greatest(ceil((k.lat - f.y0) * 100) - 1, 0) AS BIGINT) AS y,
    CAST(day(k.ts) - 1 AS BIGINT) AS t
  FROM kept AS k CROSS JOIN fit AS f
),
fcube AS (
  SELECT x, y, t, CAST(count(*) AS BIGINT) AS v FROM fcells GROUP BY x, y, t
)
SELECT x, y, t, v FROM fcube
