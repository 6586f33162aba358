-- Stored readings between New York local 2024-03-09 00:00 and 2024-11-03 00:00.
SELECT device, time, aqi, pm_1_0, pm_2_5, pm_10, temp_f, rh, t_dew_c, tvoc, v_bat, co2, voc, pressure FROM stored_history
WHERE time >= timezone('America/New_York', TIMESTAMP '2024-03-09 00:00:00') AND time <= timezone('America/New_York', TIMESTAMP '2024-11-03 00:00:00')
