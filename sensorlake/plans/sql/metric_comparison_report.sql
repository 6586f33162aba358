-- Hour-of-day means of each menu metric per indoor device beside the outdoor sensor's.
WITH joined AS (
WITH r AS (
  SELECT device, CAST(hour(timezone('America/New_York', time)) AS INTEGER) AS hour, pm_2_5, temp_f, rh, aqi FROM stored_history WHERE time >= timezone('America/New_York', TIMESTAMP '2024-06-01 00:00:00') AND time <= timezone('America/New_York', TIMESTAMP '2024-08-31 00:00:00')
), i AS (
  SELECT device, hour, avg(pm_2_5) AS in_pm_2_5, avg(temp_f) AS in_temp_f, avg(rh) AS in_rh, avg(aqi) AS in_aqi, avg(CASE WHEN temp_f IS NULL OR rh IS NULL THEN NULL
         WHEN temp_f < 80 OR rh < 40 THEN 0.5e0 * (temp_f + 61.0e0 + (temp_f - 68.0e0) * 1.2e0 + rh * 0.094e0)
         WHEN rh > 85 AND temp_f >= 80 AND temp_f <= 87
           THEN (-42.379e0 + 2.04901523e0 * temp_f + 10.14333127e0 * rh - 0.22475541e0 * temp_f * rh - 6.83783e-3 * temp_f * temp_f - 5.481717e-2 * rh * rh + 1.22874e-3 * temp_f * temp_f * rh + 8.5282e-4 * temp_f * rh * rh - 1.99e-6 * temp_f * temp_f * rh * rh) + ((rh - 85.0e0) / 10.0e0) * ((87.0e0 - temp_f) / 5.0e0)
         ELSE (-42.379e0 + 2.04901523e0 * temp_f + 10.14333127e0 * rh - 0.22475541e0 * temp_f * rh - 6.83783e-3 * temp_f * temp_f - 5.481717e-2 * rh * rh + 1.22874e-3 * temp_f * temp_f * rh + 8.5282e-4 * temp_f * rh * rh - 1.99e-6 * temp_f * temp_f * rh * rh) END) AS in_heat_index FROM r WHERE NOT starts_with(device, '88439') GROUP BY device, hour
), o AS (
  SELECT hour, avg(pm_2_5) AS out_pm_2_5, avg(temp_f) AS out_temp_f, avg(rh) AS out_rh, avg(aqi) AS out_aqi, avg(CASE WHEN temp_f IS NULL OR rh IS NULL THEN NULL
         WHEN temp_f < 80 OR rh < 40 THEN 0.5e0 * (temp_f + 61.0e0 + (temp_f - 68.0e0) * 1.2e0 + rh * 0.094e0)
         WHEN rh > 85 AND temp_f >= 80 AND temp_f <= 87
           THEN (-42.379e0 + 2.04901523e0 * temp_f + 10.14333127e0 * rh - 0.22475541e0 * temp_f * rh - 6.83783e-3 * temp_f * temp_f - 5.481717e-2 * rh * rh + 1.22874e-3 * temp_f * temp_f * rh + 8.5282e-4 * temp_f * rh * rh - 1.99e-6 * temp_f * temp_f * rh * rh) + ((rh - 85.0e0) / 10.0e0) * ((87.0e0 - temp_f) / 5.0e0)
         ELSE (-42.379e0 + 2.04901523e0 * temp_f + 10.14333127e0 * rh - 0.22475541e0 * temp_f * rh - 6.83783e-3 * temp_f * temp_f - 5.481717e-2 * rh * rh + 1.22874e-3 * temp_f * temp_f * rh + 8.5282e-4 * temp_f * rh * rh - 1.99e-6 * temp_f * temp_f * rh * rh) END) AS out_heat_index FROM r WHERE device = '88439' GROUP BY hour
), devices AS (SELECT DISTINCT device FROM i),
grid AS (
  SELECT device, hour FROM i
  UNION
  SELECT d.device, o.hour FROM devices d, o
)
SELECT * FROM grid LEFT JOIN i USING (device, hour) LEFT JOIN o USING (hour)
)
SELECT device, 'pm_2_5' AS metric, hour, in_pm_2_5 AS indoor_mean, out_pm_2_5 AS outdoor_mean FROM joined
UNION ALL
SELECT device, 'temp_f' AS metric, hour, in_temp_f AS indoor_mean, out_temp_f AS outdoor_mean FROM joined
UNION ALL
SELECT device, 'rh' AS metric, hour, in_rh AS indoor_mean, out_rh AS outdoor_mean FROM joined
UNION ALL
SELECT device, 'aqi' AS metric, hour, in_aqi AS indoor_mean, out_aqi AS outdoor_mean FROM joined
UNION ALL
SELECT device, 'heat_index' AS metric, hour, in_heat_index AS indoor_mean, out_heat_index AS outdoor_mean FROM joined
