-- Each trip's days from 2029-01-01, trips outside the month dropped.
SELECT tpep_pickup_datetime, t FROM (
  SELECT tpep_pickup_datetime,
         CAST(date_diff('day', DATE '2029-01-01', CAST(tpep_pickup_datetime AS DATE)) AS BIGINT) AS t
  FROM yellow_trips) AS s
WHERE t BETWEEN 0 AND 30
