-- Daily means of the five report metrics per device and New York local date.
SELECT device, CAST(timezone('America/New_York', time) AS DATE) AS date, avg(pm_2_5) AS pm_2_5, avg(temp_f) AS temp_f, avg(rh) AS rh, avg(aqi) AS aqi,
       avg(CASE WHEN temp_f IS NULL OR rh IS NULL THEN NULL
         WHEN temp_f < 80 OR rh < 40 THEN 0.5e0 * (temp_f + 61.0e0 + (temp_f - 68.0e0) * 1.2e0 + rh * 0.094e0)
         WHEN rh > 85 AND temp_f >= 80 AND temp_f <= 87
           THEN (-42.379e0 + 2.04901523e0 * temp_f + 10.14333127e0 * rh - 0.22475541e0 * temp_f * rh - 6.83783e-3 * temp_f * temp_f - 5.481717e-2 * rh * rh + 1.22874e-3 * temp_f * temp_f * rh + 8.5282e-4 * temp_f * rh * rh - 1.99e-6 * temp_f * temp_f * rh * rh) + ((rh - 85.0e0) / 10.0e0) * ((87.0e0 - temp_f) / 5.0e0)
         ELSE (-42.379e0 + 2.04901523e0 * temp_f + 10.14333127e0 * rh - 0.22475541e0 * temp_f * rh - 6.83783e-3 * temp_f * temp_f - 5.481717e-2 * rh * rh + 1.22874e-3 * temp_f * temp_f * rh + 8.5282e-4 * temp_f * rh * rh - 1.99e-6 * temp_f * temp_f * rh * rh) END) AS heat_index
FROM stored_history
GROUP BY device, date
