-- Daily PM2.5 and temperature means per display name (nulls form one group).
SELECT display_name, timezone('UTC', make_timestamp((epoch_us(time) // 86400000000) * 86400000000)) AS time, count(*) AS n_points, avg(pm_2_5) AS pm_2_5, avg(temp_c) AS temp_c
FROM env_points GROUP BY ALL
