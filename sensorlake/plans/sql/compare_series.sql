-- Raw indoor and outdoor PM2.5 series over New York local 2024-06-01 .. 2024-06-30 00:00.
SELECT CASE WHEN device = '88439' THEN 'outdoor' ELSE 'indoor' END AS role, device, time, pm_2_5 AS value
FROM stored_history
WHERE time >= timezone('America/New_York', TIMESTAMP '2024-06-01 00:00:00') AND time <= timezone('America/New_York', TIMESTAMP '2024-06-30 00:00:00')
  AND (device = '88439' OR NOT starts_with(device, '88439'))
