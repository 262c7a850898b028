-- The fitted job's Gi* of every occupied cell.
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
),
offsets AS (
  SELECT a.d AS dx, b.d AS dy, c.d AS dt
  FROM range(-1, 2) AS a(d), range(-1, 2) AS b(d), range(-1, 2) AS c(d)
),
fhood AS (
  SELECT c.x, c.y, c.t, c.v, c.x + o.dx AS x2, c.y + o.dy AS y2, c.t + o.dt AS t2
  FROM fcube AS c CROSS JOIN offsets AS o CROSS JOIN fit AS f
  WHERE NOT (o.dx = -1 AND ((c.x = 0 AND c.y = 0) OR (c.y > 0 AND c.x * (f.yc + 1) + c.y < f.xc)))
    AND NOT (o.dy = -1 AND c.y = 0)
    AND c.t + o.dt BETWEEN 0 AND 30
),
fsums AS (
  SELECT h.x, h.y, h.t, any_value(h.v) AS v, CAST(coalesce(sum(n.v), 0) AS BIGINT) AS local_sum,
         CAST(count(*) AS BIGINT) AS w
  FROM fhood AS h LEFT JOIN fcube AS n ON n.x = h.x2 AND n.y = h.y2 AND n.t = h.t2
  GROUP BY h.x, h.y, h.t
),
fmom AS (
  SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(v) AS BIGINT) // count(*) AS m,
         CAST(sum(CAST(v AS HUGEINT) * v) AS BIGINT) // count(*) AS sq
  FROM fcube
),
fscored AS (
  SELECT s.x, s.y, s.t, s.v, s.local_sum, s.w,
    CASE WHEN sqrt(CAST(p.sq - p.m * p.m AS DOUBLE)) > 0 AND p.n > 1
              AND (p.n * s.w - s.w * s.w) // (p.n - 1) > 0
         THEN (s.local_sum - p.m * s.w)
              / (sqrt(CAST(p.sq - p.m * p.m AS DOUBLE)) * sqrt(CAST((p.n * s.w - s.w * s.w) // (p.n - 1) AS DOUBLE)))
    END AS z
  FROM fsums AS s CROSS JOIN fmom AS p
)
SELECT x, y, t, v, local_sum, w, z FROM fscored
