-- Server points of one device in a UTC range, within a 120-day look-back.
SELECT time, dev_id, display_name, received_at, aqi, tvoc, dust_0_3, dust_0_5, dust_1_0, dust_2_5, dust_5, dust_10, pm_1_0, pm_2_5, pm_10, temp_c, rh, t_dew_c, v_bat, boot FROM env_points
WHERE dev_id = 'node-0a1165738240'
  AND time >= TIMESTAMPTZ '2024-06-01 04:00:00+00' AND time < TIMESTAMPTZ '2024-09-01 04:00:00+00'
  AND time > TIMESTAMPTZ '2024-12-01 00:00:00+00' - INTERVAL 120 DAY AND time <= TIMESTAMPTZ '2024-12-01 00:00:00+00'
