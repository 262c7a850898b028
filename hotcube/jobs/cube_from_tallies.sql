-- Per-split partial counts merged into one count per cell.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
)
SELECT x, y, t, v FROM cube
