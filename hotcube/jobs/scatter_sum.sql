-- Every cell's count added to all 27 cells around it, unclipped.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
),
offsets AS (
  SELECT a.d AS dx, b.d AS dy, c.d AS dt
  FROM range(-1, 2) AS a(d), range(-1, 2) AS b(d), range(-1, 2) AS c(d)
)
SELECT c.x + o.dx AS x, c.y + o.dy AS y, c.t + o.dt AS t, CAST(sum(c.v) AS BIGINT) AS local_sum
FROM cube AS c CROSS JOIN offsets AS o
GROUP BY 1, 2, 3
