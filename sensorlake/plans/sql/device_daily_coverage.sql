-- Hours with data per device and New York local day.
WITH d AS (
  SELECT dev_id AS device, CAST(timezone('America/New_York', time) AS DATE) AS date, count(*) AS n_points,
         CAST(count(DISTINCT epoch_us(time) // 3600000000) AS INTEGER) AS hours_with_data
  FROM env_points GROUP BY ALL
), h AS (
  SELECT *, CAST(round((epoch(timezone('America/New_York', CAST(date + 1 AS TIMESTAMP))) - epoch(timezone('America/New_York', CAST(date AS TIMESTAMP)))) / 3600) AS INTEGER) AS hours_in_day
  FROM d
)
SELECT device, date, n_points, hours_with_data, hours_in_day, hours_with_data / hours_in_day AS coverage FROM h
