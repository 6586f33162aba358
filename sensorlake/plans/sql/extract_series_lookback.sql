-- Millisecond-bucket means over the day before 2024-12-01T00:00:00Z, empty buckets left out.
SELECT * FROM (
  SELECT dev_id AS device, timezone('UTC', make_timestamp((epoch_us(time) // 1000) * 1000)) AS time,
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
  FROM env_points
  WHERE time > TIMESTAMPTZ '2024-11-30 00:00:00+00' AND time <= TIMESTAMPTZ '2024-12-01 00:00:00+00'
  GROUP BY ALL)
WHERE aqi IS NOT NULL OR tvoc IS NOT NULL OR dust_0_3 IS NOT NULL OR dust_0_5 IS NOT NULL OR dust_1_0 IS NOT NULL OR dust_2_5 IS NOT NULL OR dust_5 IS NOT NULL OR dust_10 IS NOT NULL OR pm_1_0 IS NOT NULL OR pm_2_5 IS NOT NULL OR pm_10 IS NOT NULL OR temp_c IS NOT NULL OR rh IS NOT NULL OR t_dew_c IS NOT NULL OR v_bat IS NOT NULL OR boot IS NOT NULL
