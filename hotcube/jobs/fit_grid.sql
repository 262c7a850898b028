-- The grid fitted to the kept pickups, with one padding column and row.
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
)
SELECT x0, y0, max_lon, max_lat, xc, yc, xc + 1 AS nx, yc + 1 AS ny, CAST(31 AS BIGINT) AS nt FROM fit
