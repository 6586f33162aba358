-- Hour-of-day PM2.5 means of each indoor device beside the outdoor sensor's.
SELECT device, hour, in_pm_2_5 AS indoor_mean, out_pm_2_5 AS outdoor_mean FROM (
WITH r AS (
  SELECT device, CAST(hour(timezone('America/New_York', time)) AS INTEGER) AS hour, pm_2_5, temp_f, rh, aqi FROM stored_history WHERE time >= timezone('America/New_York', TIMESTAMP '2024-06-01 00:00:00') AND time <= timezone('America/New_York', TIMESTAMP '2024-08-31 00:00:00')
), i AS (
  SELECT device, hour, avg(pm_2_5) AS in_pm_2_5 FROM r WHERE NOT starts_with(device, '88439') GROUP BY device, hour
), o AS (
  SELECT hour, avg(pm_2_5) AS out_pm_2_5 FROM r WHERE device = '88439' GROUP BY hour
), devices AS (SELECT DISTINCT device FROM i),
grid AS (
  SELECT device, hour FROM i
  UNION
  SELECT d.device, o.hour FROM devices d, o
)
SELECT * FROM grid LEFT JOIN i USING (device, hour) LEFT JOIN o USING (hour)
)
