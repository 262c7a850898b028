-- Standard Gi* of every cell of the 55 x 40 x 31 grid.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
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
)
SELECT x, y, t, v, local_sum, w, z FROM scored
