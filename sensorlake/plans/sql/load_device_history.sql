-- One device's stored history in time order.
SELECT device, time, aqi, pm_1_0, pm_2_5, pm_10, temp_f, rh, t_dew_c, tvoc, v_bat, co2, voc, pressure FROM stored_history
WHERE device = 'node-0a1165738240' AND time IS NOT NULL ORDER BY time
