-- Each occupied space cell labelled by its south-west corner.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
)
SELECT DISTINCT x, y, 4050 + y AS lat_cell, -7425 + x AS lon_cell FROM cube WHERE x BETWEEN 0 AND 54 AND y BETWEEN 0 AND 39 AND t BETWEEN 0 AND 30
