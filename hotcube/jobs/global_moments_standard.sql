-- Moments over all 68,200 standard cells, empty ones as 0.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
),
s AS (SELECT CAST(coalesce(sum(v), 0) AS BIGINT) AS total,
             CAST(coalesce(sum(CAST(v AS HUGEINT) * v), 0) AS BIGINT) AS total_sq
      FROM cube WHERE x BETWEEN 0 AND 54 AND y BETWEEN 0 AND 39 AND t BETWEEN 0 AND 30)
SELECT CAST(68200 AS BIGINT) AS n, total, total_sq, CAST(total AS DOUBLE) / 68200 AS mean,
       CASE WHEN CAST(total_sq AS DOUBLE) / 68200 - (CAST(total AS DOUBLE) / 68200) * (CAST(total AS DOUBLE) / 68200) > 0
            THEN sqrt(CAST(total_sq AS DOUBLE) / 68200 - (CAST(total AS DOUBLE) / 68200) * (CAST(total AS DOUBLE) / 68200))
            ELSE 0 END AS sd
FROM s
