-- The kept pickups' extent snapped outward to whole hundredths of a degree.
WITH kept AS (
  SELECT tpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat
  FROM yellow_trips
  WHERE pickup_longitude >= -74.25 AND pickup_longitude <= -73.70
    AND pickup_latitude >= 40.50 AND pickup_latitude <= 40.90
    AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
),
q AS (
  SELECT min(CAST(floor(lon * 1e9 + 0.5) AS BIGINT)) AS qw, max(CAST(floor(lon * 1e9 + 0.5) AS BIGINT)) AS qe,
         min(CAST(floor(lat * 1e9 + 0.5) AS BIGINT)) AS qs, max(CAST(floor(lat * 1e9 + 0.5) AS BIGINT)) AS qn
  FROM kept HAVING count(*) > 0
),
e AS (
  SELECT CAST(floor(qw / 10000000) AS BIGINT) AS west, CAST(ceil(qe / 10000000) AS BIGINT) AS east,
         CAST(floor(qs / 10000000) AS BIGINT) AS south, CAST(ceil(qn / 10000000) AS BIGINT) AS north
  FROM q
)
SELECT west, south, greatest(east - west, 1) AS nx, greatest(north - south, 1) AS ny, CAST(31 AS BIGINT) AS nt FROM e
