-- Local hour of highest mean PM2.5 per device, earliest on a tie.
WITH rows AS (
  SELECT device, pm_2_5, temp_f, rh, aqi, CAST(hour(timezone('America/New_York', time)) AS INTEGER) AS hour,
         CASE WHEN temp_f IS NULL OR rh IS NULL THEN NULL
         WHEN temp_f < 80 OR rh < 40 THEN 0.5e0 * (temp_f + 61.0e0 + (temp_f - 68.0e0) * 1.2e0 + rh * 0.094e0)
         WHEN rh > 85 AND temp_f >= 80 AND temp_f <= 87
           THEN (-42.379e0 + 2.04901523e0 * temp_f + 10.14333127e0 * rh - 0.22475541e0 * temp_f * rh - 6.83783e-3 * temp_f * temp_f - 5.481717e-2 * rh * rh + 1.22874e-3 * temp_f * temp_f * rh + 8.5282e-4 * temp_f * rh * rh - 1.99e-6 * temp_f * temp_f * rh * rh) + ((rh - 85.0e0) / 10.0e0) * ((87.0e0 - temp_f) / 5.0e0)
         ELSE (-42.379e0 + 2.04901523e0 * temp_f + 10.14333127e0 * rh - 0.22475541e0 * temp_f * rh - 6.83783e-3 * temp_f * temp_f - 5.481717e-2 * rh * rh + 1.22874e-3 * temp_f * temp_f * rh + 8.5282e-4 * temp_f * rh * rh - 1.99e-6 * temp_f * temp_f * rh * rh) END AS heat_index
  FROM stored_history
  WHERE TRUE
), hourly AS (
  SELECT device, hour, avg(pm_2_5) AS mean_pm25 FROM rows GROUP BY device, hour
), peak AS (
  SELECT device, hour AS peak_hour, mean_pm25 AS peak_mean FROM (
    SELECT device, hour, mean_pm25,
           row_number() OVER (PARTITION BY device ORDER BY mean_pm25 DESC, hour ASC) AS rn
    FROM hourly WHERE mean_pm25 IS NOT NULL) WHERE rn = 1
), stats AS (
  SELECT device, count(*) AS n_rows, avg(pm_2_5) AS avg_pm25, max(pm_2_5) AS max_pm25, min(pm_2_5) AS min_pm25,
         avg(temp_f) AS avg_temp_f, avg(rh) AS avg_rh, avg(aqi) AS avg_aqi, avg(heat_index) AS avg_heat_index
  FROM rows GROUP BY device
)
SELECT device, CAST(peak_hour AS INTEGER) AS peak_hour, peak_mean
FROM stats LEFT JOIN peak USING (device)
