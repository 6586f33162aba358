-- Mean of each field per device and UTC hour, with the point count.
SELECT dev_id AS device, timezone('UTC', make_timestamp((epoch_us(time) // 3600000000) * 3600000000)) AS time, count(*) AS n_points,
       avg(aqi) AS aqi,
       avg(tvoc) AS tvoc,
       avg(dust_0_3) AS dust_0_3,
       avg(dust_0_5) AS dust_0_5,
       avg(dust_1_0) AS dust_1_0,
       avg(dust_2_5) AS dust_2_5,
       avg(dust_5) AS dust_5,
       avg(dust_10) AS dust_10,
       avg(pm_1_0) AS pm_1_0,
       avg(pm_2_5) AS pm_2_5,
       avg(pm_10) AS pm_10,
       avg(temp_c) AS temp_c,
       avg(rh) AS rh,
       avg(t_dew_c) AS t_dew_c,
       avg(v_bat) AS v_bat,
       avg(boot) AS boot
FROM env_points GROUP BY ALL
