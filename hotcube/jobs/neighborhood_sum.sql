-- Sum of counts over each occupied cell's clipped neighbourhood.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
),
offsets AS (
  SELECT a.d AS dx, b.d AS dy, c.d AS dt
  FROM range(-1, 2) AS a(d), range(-1, 2) AS b(d), range(-1, 2) AS c(d)
)
SELECT c.x, c.y, c.t, any_value(c.v) AS v, CAST(coalesce(sum(n.v), 0) AS BIGINT) AS local_sum
FROM cube AS c CROSS JOIN offsets AS o
LEFT JOIN cube AS n ON n.x = c.x + o.dx AND n.y = c.y + o.dy AND n.t = c.t + o.dt
WHERE c.x BETWEEN 0 AND 54 AND c.y BETWEEN 0 AND 39 AND c.t BETWEEN 0 AND 30
  AND c.x + o.dx BETWEEN 0 AND 54 AND c.y + o.dy BETWEEN 0 AND 39 AND c.t + o.dt BETWEEN 0 AND 30
GROUP BY c.x, c.y, c.t
