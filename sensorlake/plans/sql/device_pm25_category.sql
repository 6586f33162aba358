-- PM2.5 category, label and colour of each device from its whole-history mean.
WITH m AS (SELECT device, avg(pm_2_5) AS avg_pm25 FROM stored_history GROUP BY device)
SELECT device, avg_pm25, CASE WHEN avg_pm25 IS NULL THEN NULL WHEN avg_pm25 <= 12.0 THEN 'Good' WHEN avg_pm25 <= 35.4 THEN 'Moderate'
         WHEN avg_pm25 <= 55.4 THEN 'Unhealthy for Sensitive Groups' WHEN avg_pm25 <= 150.4 THEN 'Unhealthy'
         WHEN avg_pm25 <= 250.4 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category,
       CASE WHEN avg_pm25 IS NULL THEN NULL WHEN avg_pm25 <= 12.0 THEN 'Good (0–12 µg/m³)'
         WHEN avg_pm25 <= 35.4 THEN 'Moderate (12.1–35.4 µg/m³)'
         WHEN avg_pm25 <= 55.4 THEN 'Unhealthy for Sensitive Groups (35.5–55.4 µg/m³)'
         WHEN avg_pm25 <= 150.4 THEN 'Unhealthy (55.5–150.4 µg/m³)'
         WHEN avg_pm25 <= 250.4 THEN 'Very Unhealthy (150.5–250.4 µg/m³)' ELSE 'Hazardous (250.5+ µg/m³)' END AS label,
       CASE WHEN avg_pm25 IS NULL THEN NULL WHEN avg_pm25 <= 12.0 THEN 'green' WHEN avg_pm25 <= 35.4 THEN 'yellow'
         WHEN avg_pm25 <= 55.4 THEN 'orange' WHEN avg_pm25 <= 150.4 THEN 'red' WHEN avg_pm25 <= 250.4 THEN 'purple' ELSE 'maroon' END AS color
FROM m
