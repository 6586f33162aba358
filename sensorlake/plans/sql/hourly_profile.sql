-- Mean PM2.5 per device and New York local hour of day.
SELECT device, CAST(hour(timezone('America/New_York', time)) AS INTEGER) AS hour, count(*) AS n_rows, avg(pm_2_5) AS mean_pm25
FROM stored_history GROUP BY device, hour
