-- Real-valued moments over occupied cells only.
WITH cube AS (
  SELECT x, y, t, CAST(sum(v) AS BIGINT) AS v
  FROM (SELECT DISTINCT split_id, x, y, t, v FROM cell_tallies) AS d
  GROUP BY x, y, t
),
s AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(coalesce(sum(v), 0) AS BIGINT) AS total,
             CAST(coalesce(sum(CAST(v AS HUGEINT) * v), 0) AS BIGINT) AS total_sq FROM cube)
SELECT n, total, total_sq,
       CASE WHEN n > 0 THEN CAST(total AS DOUBLE) / n END AS mean,
       CASE WHEN n > 0 THEN sqrt(greatest(CAST(total_sq AS DOUBLE) / n - (CAST(total AS DOUBLE) / n) * (CAST(total AS DOUBLE) / n), 0)) END AS sd
FROM s
