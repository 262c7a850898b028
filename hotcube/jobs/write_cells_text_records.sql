-- One SpaceTimeValueTuple text record per cube cell.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
)
SELECT 'SpaceTimeValueTuple(x:' || x || ',y:' || y || ',t:' || t || ',v:' || v || ')' AS value FROM cube
