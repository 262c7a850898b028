-- Top 50 cells by standard Gi* on the 550 x 400 x 31 grid of 0.001-degree cells.
WITH kept AS (
  SELECT tpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat
  FROM yellow_trips
  WHERE pickup_longitude >= -74.25 AND pickup_longitude <= -73.70
    AND pickup_latitude >= 40.50 AND pickup_latitude <= 40.90
    AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
),
cells AS (
  SELECT ts, lon, lat,
    least((CAST(floor(lon * 1e9 + 0.5) AS BIGINT) + 74250000000) // 1000000, 549) AS x,
    least((CAST(floor(lat * 1e9 + 0.5) AS BIGINT) - 40500000000) // 1000000, 399) AS y,
    CAST(day(ts) - 1 AS BIGINT) AS t
  FROM kept
),
cube AS (
  SELECT x, y, t, CAST(count(*) AS BIGINT) AS v FROM cells GROUP BY x, y, t
),
offsets AS (
  SELECT a.d AS dx, b.d AS dy, c.d AS dt
  FROM range(-1, 2) AS a(d), range(-1, 2) AS b(d), range(-1, 2) AS c(d)
),
moments AS (
  SELECT CAST(coalesce(sum(v), 0) AS DOUBLE) / 6820000 AS mean,
         CAST(coalesce(sum(CAST(v AS HUGEINT) * v), 0) AS DOUBLE) / 6820000 AS mean_sq
  FROM cube
),
spread AS (
  SELECT mean, CASE WHEN mean_sq - mean * mean > 0 THEN sqrt(mean_sq - mean * mean) ELSE 0 END AS sd
  FROM moments
),
sums AS (
  SELECT c.x + o.dx AS x, c.y + o.dy AS y, c.t + o.dt AS t, sum(c.v) AS local_sum
  FROM cube AS c CROSS JOIN offsets AS o
  WHERE c.x + o.dx BETWEEN 0 AND 549 AND c.y + o.dy BETWEEN 0 AND 399
    AND c.t + o.dt BETWEEN 0 AND 30
  GROUP BY 1, 2, 3
),
grid AS (
  SELECT CAST(id // 12400 AS BIGINT) AS x, CAST((id // 31) % 400 AS BIGINT) AS y,
         CAST(id % 31 AS BIGINT) AS t
  FROM range(6820000) AS r(id)
),
sized AS (
  SELECT g.x, g.y, g.t, coalesce(s.local_sum, 0) AS local_sum,
         (3 - (g.x = 0)::INT - (g.x = 549)::INT) * (3 - (g.y = 0)::INT - (g.y = 399)::INT)
           * (3 - (g.t = 0)::INT - (g.t = 30)::INT) AS w
  FROM grid AS g LEFT JOIN sums AS s ON s.x = g.x AND s.y = g.y AND s.t = g.t
),
scored AS (
  SELECT x, y, t,
         CASE WHEN p.sd > 0 AND CAST(6820000::BIGINT * w - w * w AS DOUBLE) / 6819999 > 0
              THEN (local_sum - p.mean * w) / (p.sd * sqrt(CAST(6820000::BIGINT * w - w * w AS DOUBLE) / 6819999))
         END AS z
  FROM sized CROSS JOIN spread AS p
)
SELECT CAST(row_number() OVER (ORDER BY z DESC, x, y, t) AS BIGINT) AS rank,
       40500 + y AS lat_cell, -74250 + x AS lon_cell, t, z
FROM scored
WHERE z IS NOT NULL AND NOT isnan(z)
ORDER BY z DESC, x, y, t
LIMIT 50
