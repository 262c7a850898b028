-- Kept pickups with their standard cell and day (exact binning).
WITH kept AS (
  SELECT tpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat
  FROM yellow_trips
  WHERE pickup_longitude >= -74.25 AND pickup_longitude <= -73.70
    AND pickup_latitude >= 40.50 AND pickup_latitude <= 40.90
    AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
),
cells AS (
  SELECT ts, lon, lat,
    least((CAST(floor(lon * 1e9 + 0.5) AS BIGINT) + 74250000000) // 10000000, 54) AS x,
    least((CAST(floor(lat * 1e9 + 0.5) AS BIGINT) - 40500000000) // 10000000, 39) AS y,
    CAST(day(ts) - 1 AS BIGINT) AS t
  FROM kept
)
SELECT ts AS tpep_pickup_datetime, lon, lat, x, y, t FROM cells
