-- The 50 cells with the most pickups.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
)
SELECT CAST(row_number() OVER (ORDER BY v DESC, x, y, t) AS BIGINT) AS rank, x, y, t, v
FROM cube ORDER BY v DESC, x, y, t LIMIT 50
