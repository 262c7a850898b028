-- Every space-time cell of the standard grid with its count, 0 when empty.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
),
grid AS (
  SELECT gx.x, gy.y, gt.t FROM range(55) AS gx(x), range(40) AS gy(y), range(31) AS gt(t)
)
SELECT CAST(g.x AS BIGINT) AS x, CAST(g.y AS BIGINT) AS y, CAST(g.t AS BIGINT) AS t,
       CAST(g.x * 40 + g.y AS BIGINT) AS cell_id, CAST(coalesce(c.v, 0) AS BIGINT) AS v
FROM grid AS g LEFT JOIN cube AS c ON c.x = g.x AND c.y = g.y AND c.t = g.t
