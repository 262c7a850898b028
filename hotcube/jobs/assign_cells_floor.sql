-- Kept pickups binned by floating-point division and floor.
WITH kept AS (
  SELECT tpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat
  FROM yellow_trips
  WHERE pickup_longitude >= -74.25 AND pickup_longitude <= -73.70
    AND pickup_latitude >= 40.50 AND pickup_latitude <= 40.90
    AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
)
SELECT ts AS tpep_pickup_datetime, lon, lat,
  CAST(floor((lon - (-74.25)) / 0.01::DOUBLE) AS BIGINT) AS x,
  CAST(floor((lat - 40.5) / 0.01::DOUBLE) AS BIGINT) AS y,
  CAST(day(ts) - 1 AS BIGINT) AS t
FROM kept
