-- Pickup coordinates in thousandths of a degree, truncated toward zero.
SELECT pickup_longitude, pickup_latitude,
  CASE WHEN NOT isnan(pickup_longitude) THEN CAST(trunc(pickup_longitude * 1000) AS BIGINT) END AS lon_fp,
  CASE WHEN NOT isnan(pickup_latitude) THEN CAST(trunc(pickup_latitude * 1000) AS BIGINT) END AS lat_fp
FROM yellow_trips
