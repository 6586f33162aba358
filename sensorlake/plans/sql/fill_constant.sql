-- Hourly PM2.5 means on a complete grid, empty buckets zero.
WITH pts AS (SELECT dev_id AS device, time, pm_2_5 FROM env_points WHERE time >= TIMESTAMPTZ '2024-10-07 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-14 00:00:00+00'),
means AS (SELECT device, timezone('UTC', make_timestamp((epoch_us(time) // 3600000000) * 3600000000)) AS time, avg(pm_2_5) AS value FROM pts GROUP BY ALL),
grid AS (SELECT d.device, timezone('UTC', t.range) AS time
         FROM (SELECT DISTINCT device FROM pts) d,
              range(TIMESTAMP '2024-10-07 00:00:00', TIMESTAMP '2024-10-14 00:00:00', INTERVAL 1 HOUR) t),
filled AS (SELECT device, time, value FROM grid LEFT JOIN means USING (device, time))
SELECT device, time, coalesce(value, 0.0e0) AS value FROM filled
