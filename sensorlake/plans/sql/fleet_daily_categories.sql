-- Daily PM2.5 category of every device and New York local date.
WITH d AS (SELECT device, CAST(timezone('America/New_York', time) AS DATE) AS date, count(*) AS n_rows, avg(pm_2_5) AS mean_pm25
           FROM stored_history GROUP BY device, date)
SELECT device, date, n_rows, mean_pm25, CASE WHEN mean_pm25 IS NULL THEN NULL WHEN mean_pm25 <= 12.0 THEN 'Good' WHEN mean_pm25 <= 35.4 THEN 'Moderate'
         WHEN mean_pm25 <= 55.4 THEN 'Unhealthy for Sensitive Groups' WHEN mean_pm25 <= 150.4 THEN 'Unhealthy'
         WHEN mean_pm25 <= 250.4 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category, CASE WHEN mean_pm25 IS NULL THEN NULL WHEN mean_pm25 <= 12.0 THEN 'green' WHEN mean_pm25 <= 35.4 THEN 'yellow'
         WHEN mean_pm25 <= 55.4 THEN 'orange' WHEN mean_pm25 <= 150.4 THEN 'red' WHEN mean_pm25 <= 250.4 THEN 'purple' ELSE 'maroon' END AS color FROM d
