-- Scaled PM2.5 mean beside plain means per device and UTC day.
SELECT dev_id AS device, timezone('UTC', make_timestamp((epoch_us(time) // 86400000000) * 86400000000)) AS time, avg(pm_2_5) * 2.5e0 AS pm25_scaled, avg(rh) AS rh, avg(temp_c) AS temp_c
FROM env_points GROUP BY ALL
