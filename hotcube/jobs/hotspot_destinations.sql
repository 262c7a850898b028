-- Where the trips of each of the 50 hottest pickup cells end.
WITH kept AS (
  SELECT tpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat,
         dropoff_longitude AS lon2, dropoff_latitude AS lat2
  FROM yellow_trips
  WHERE pickup_longitude >= -74.25 AND pickup_longitude <= -73.70
    AND pickup_latitude >= 40.50 AND pickup_latitude <= 40.90
    AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
),
cells AS (
  SELECT ts, lon, lat, lon2, lat2,
    least((CAST(floor(lon * 1e9 + 0.5) AS BIGINT) + 74250000000) // 10000000, 54) AS x,
    least((CAST(floor(lat * 1e9 + 0.5) AS BIGINT) - 40500000000) // 10000000, 39) AS y,
    CAST(day(ts) - 1 AS BIGINT) AS t
  FROM kept
),
cube AS (
  SELECT x, y, t, CAST(count(*) AS BIGINT) AS v FROM cells GROUP BY x, y, t
),
grid AS (
  SELECT gx.x, gy.y, gt.t FROM range(55) AS gx(x), range(40) AS gy(y), range(31) AS gt(t)
),
offsets AS (
  SELECT a.d AS dx, b.d AS dy, c.d AS dt
  FROM range(-1, 2) AS a(d), range(-1, 2) AS b(d), range(-1, 2) AS c(d)
),
moments AS (
  SELECT CAST(coalesce(sum(v), 0) AS DOUBLE) / 68200 AS mean,
         CAST(coalesce(sum(CAST(v AS HUGEINT) * v), 0) AS DOUBLE) / 68200 AS mean_sq
  FROM cube WHERE x BETWEEN 0 AND 54 AND y BETWEEN 0 AND 39 AND t BETWEEN 0 AND 30
),
spread AS (
  SELECT mean, CASE WHEN mean_sq - mean * mean > 0 THEN sqrt(mean_sq - mean * mean) ELSE 0 END AS sd
  FROM moments
),
hood AS (
  SELECT g.x, g.y, g.t, g.x + o.dx AS x2, g.y + o.dy AS y2, g.t + o.dt AS t2
  FROM grid AS g, offsets AS o
  WHERE g.x + o.dx BETWEEN 0 AND 54 AND g.y + o.dy BETWEEN 0 AND 39 AND g.t + o.dt BETWEEN 0 AND 30
),
summed AS (
  SELECT h.x, h.y, h.t, CAST(coalesce(sum(c.v), 0) AS BIGINT) AS local_sum, CAST(count(*) AS BIGINT) AS w
  FROM hood AS h LEFT JOIN cube AS c ON c.x = h.x2 AND c.y = h.y2 AND c.t = h.t2
  GROUP BY h.x, h.y, h.t
),
scored AS (
  SELECT s.x, s.y, s.t, CAST(coalesce(c.v, 0) AS BIGINT) AS v, s.local_sum, s.w,
         CASE WHEN p.sd > 0 AND CAST(68200 * s.w - s.w * s.w AS DOUBLE) / 68199 > 0
              THEN (s.local_sum - p.mean * s.w)
                   / (p.sd * sqrt(CAST(68200 * s.w - s.w * s.w AS DOUBLE) / 68199))
         END AS z
  FROM summed AS s CROSS JOIN spread AS p
  LEFT JOIN cube AS c ON c.x = s.x AND c.y = s.y AND c.t = s.t
),
hot AS (
  SELECT CAST(row_number() OVER (ORDER BY z DESC, x, y, t) AS BIGINT) AS rank,
         4050 + y AS lat_cell, -7425 + x AS lon_cell, t, z
  FROM scored
  WHERE z IS NOT NULL AND NOT isnan(z)
  ORDER BY z DESC, x, y, t
  LIMIT 50
),
ends AS (
  SELECT h.rank, h.lat_cell, h.lon_cell, h.t,
    CASE WHEN inside THEN 4050 + least((CAST(floor(lat2 * 1e9 + 0.5) AS BIGINT) - 40500000000) // 10000000, 39) END AS to_lat_cell,
    CASE WHEN inside THEN -7425 + least((CAST(floor(lon2 * 1e9 + 0.5) AS BIGINT) + 74250000000) // 10000000, 54) END AS to_lon_cell
  FROM (SELECT *, coalesce(lon2 BETWEEN -74.25 AND -73.70 AND lat2 BETWEEN 40.50 AND 40.90
                           AND NOT isnan(lon2) AND NOT isnan(lat2), false) AS inside FROM cells) AS c
  JOIN hot AS h ON h.lat_cell = 4050 + c.y AND h.lon_cell = -7425 + c.x AND h.t = c.t
),
counted AS (
  SELECT rank, lat_cell, lon_cell, t, to_lat_cell, to_lon_cell, CAST(count(*) AS BIGINT) AS trips
  FROM ends GROUP BY ALL
)
SELECT *, trips / CAST(sum(trips) OVER (PARTITION BY rank) AS DOUBLE) AS share
FROM counted QUALIFY to_lat_cell IS NOT NULL
