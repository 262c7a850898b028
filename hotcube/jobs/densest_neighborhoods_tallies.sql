-- Top 50 grid cells by raw 3 x 3 x 3 neighbourhood count.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
),
offsets AS (
  SELECT a.d AS dx, b.d AS dy, c.d AS dt
  FROM range(-1, 2) AS a(d), range(-1, 2) AS b(d), range(-1, 2) AS c(d)
),
sums AS (
  SELECT c.x + o.dx AS x, c.y + o.dy AS y, c.t + o.dt AS t, CAST(sum(c.v) AS BIGINT) AS local_sum
  FROM cube AS c CROSS JOIN offsets AS o
  WHERE c.x BETWEEN 0 AND 54 AND c.y BETWEEN 0 AND 39 AND c.t BETWEEN 0 AND 30
    AND c.x + o.dx BETWEEN 0 AND 54 AND c.y + o.dy BETWEEN 0 AND 39 AND c.t + o.dt BETWEEN 0 AND 30
  GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY local_sum DESC, x, y, t) AS BIGINT) AS rank, x, y, t, local_sum
FROM sums ORDER BY local_sum DESC, x, y, t LIMIT 50
