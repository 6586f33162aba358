-- Raw indoor and outdoor series of every menu metric over the report range.
SELECT 'pm_2_5' AS metric, CASE WHEN device = '88439' THEN 'outdoor' ELSE 'indoor' END AS role, device, time,
       pm_2_5 AS value
FROM stored_history
WHERE time >= timezone('America/New_York', TIMESTAMP '2024-06-01 00:00:00') AND time <= timezone('America/New_York', TIMESTAMP '2024-08-31 00:00:00')
  AND (device = '88439' OR NOT starts_with(device, '88439'))
UNION ALL
SELECT 'temp_f' AS metric, CASE WHEN device = '88439' THEN 'outdoor' ELSE 'indoor' END AS role, device, time,
       temp_f AS value
FROM stored_history
WHERE time >= timezone('America/New_York', TIMESTAMP '2024-06-01 00:00:00') AND time <= timezone('America/New_York', TIMESTAMP '2024-08-31 00:00:00')
  AND (device = '88439' OR NOT starts_with(device, '88439'))
UNION ALL
SELECT 'rh' AS metric, CASE WHEN device = '88439' THEN 'outdoor' ELSE 'indoor' END AS role, device, time,
       rh AS value
FROM stored_history
WHERE time >= timezone('America/New_York', TIMESTAMP '2024-06-01 00:00:00') AND time <= timezone('America/New_York', TIMESTAMP '2024-08-31 00:00:00')
  AND (device = '88439' OR NOT starts_with(device, '88439'))
UNION ALL
SELECT 'aqi' AS metric, CASE WHEN device = '88439' THEN 'outdoor' ELSE 'indoor' END AS role, device, time,
       aqi AS value
FROM stored_history
WHERE time >= timezone('America/New_York', TIMESTAMP '2024-06-01 00:00:00') AND time <= timezone('America/New_York', TIMESTAMP '2024-08-31 00:00:00')
  AND (device = '88439' OR NOT starts_with(device, '88439'))
UNION ALL
SELECT 'heat_index' AS metric, CASE WHEN device = '88439' THEN 'outdoor' ELSE 'indoor' END AS role, device, time,
       CASE WHEN temp_f IS NULL OR rh IS NULL THEN NULL
         WHEN temp_f < 80 OR rh < 40 THEN 0.5e0 * (temp_f + 61.0e0 + (temp_f - 68.0e0) * 1.2e0 + rh * 0.094e0)
         WHEN rh > 85 AND temp_f >= 80 AND temp_f <= 87
           THEN (-42.379e0 + 2.04901523e0 * temp_f + 10.14333127e0 * rh - 0.22475541e0 * temp_f * rh - 6.83783e-3 * temp_f * temp_f - 5.481717e-2 * rh * rh + 1.22874e-3 * temp_f * temp_f * rh + 8.5282e-4 * temp_f * rh * rh - 1.99e-6 * temp_f * temp_f * rh * rh) + ((rh - 85.0e0) / 10.0e0) * ((87.0e0 - temp_f) / 5.0e0)
         ELSE (-42.379e0 + 2.04901523e0 * temp_f + 10.14333127e0 * rh - 0.22475541e0 * temp_f * rh - 6.83783e-3 * temp_f * temp_f - 5.481717e-2 * rh * rh + 1.22874e-3 * temp_f * temp_f * rh + 8.5282e-4 * temp_f * rh * rh - 1.99e-6 * temp_f * temp_f * rh * rh) END AS value
FROM stored_history
WHERE time >= timezone('America/New_York', TIMESTAMP '2024-06-01 00:00:00') AND time <= timezone('America/New_York', TIMESTAMP '2024-08-31 00:00:00')
  AND (device = '88439' OR NOT starts_with(device, '88439'))
