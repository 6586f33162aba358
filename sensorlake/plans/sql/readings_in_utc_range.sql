-- Server points in [2024-10-07T00:00:00Z, 2024-10-21T23:59:59Z).
SELECT time, dev_id, display_name, received_at, aqi, tvoc, dust_0_3, dust_0_5, dust_1_0, dust_2_5, dust_5, dust_10, pm_1_0, pm_2_5, pm_10, temp_c, rh, t_dew_c, v_bat, boot FROM env_points
WHERE time >= TIMESTAMPTZ '2024-10-07 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-21 23:59:59+00'
