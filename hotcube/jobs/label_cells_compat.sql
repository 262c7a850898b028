-- Every fitted-grid cell with the fitted job's mixed-axis labels.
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
SELECT CAST(gx.x AS BIGINT) AS x, CAST(gy.y AS BIGINT) AS y,
       CAST(trunc(f.y0 * 100) AS BIGINT) + gx.x - 1 AS lat_cell,
       CAST(trunc(f.x0 * 100) AS BIGINT) + gy.y + 1 AS lon_cell
FROM fit AS f, LATERAL range(f.xc + 1) AS gx(x), LATERAL range(f.yc + 1) AS gy(y)
