-- Every space cell of the standard grid with its id, corner and total count.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
),
totals AS (SELECT x, y, sum(v) AS v FROM cube WHERE x BETWEEN 0 AND 54 AND y BETWEEN 0 AND 39 AND t BETWEEN 0 AND 30 GROUP BY x, y)
SELECT CAST(gx.x AS BIGINT) AS x, CAST(gy.y AS BIGINT) AS y, CAST(gx.x * 40 + gy.y AS BIGINT) AS cell_id,
       -74.25::DOUBLE + gx.x * 0.01::DOUBLE AS lon0, 40.5::DOUBLE + gy.y * 0.01::DOUBLE AS lat0,
       CAST(coalesce(t.v, 0) AS BIGINT) AS v
FROM range(55) AS gx(x) CROSS JOIN range(40) AS gy(y)
LEFT JOIN totals AS t ON t.x = gx.x AND t.y = gy.y
