-- For each day, the 50 space cells with the most pickups.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
),
ranked AS (SELECT t, CAST(row_number() OVER (PARTITION BY t ORDER BY v DESC, x, y) AS BIGINT) AS rank, x, y, v FROM cube)
SELECT t, rank, x, y, v FROM ranked WHERE rank <= 50
