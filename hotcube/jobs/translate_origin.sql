-- Kept pickups shifted so the south-west extreme is the origin.
WITH kept AS (
  SELECT tpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat
  FROM yellow_trips
  WHERE pickup_longitude >= -74.25 AND pickup_longitude <= -73.70
    AND pickup_latitude >= 40.50 AND pickup_latitude <= 40.90
    AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
)
SELECT lon, lat, lon - (SELECT min(lon) FROM kept) AS dx, lat - (SELECT min(lat) FROM kept) AS dy FROM kept
