-- Ten-minute buckets per device and display name, every column interpolated by itself.
WITH m AS (SELECT dev_id AS device, display_name, epoch_us(time) // 600000000 AS slot,
                  avg(pm_2_5) * 2.5 AS pm25_scaled, avg(rh) AS rh, avg(temp_c) AS temp_c
           FROM env_points WHERE time >= TIMESTAMPTZ '2024-10-07 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-21 23:59:59+00' GROUP BY ALL),
     g AS (SELECT device, display_name, epoch_us(TIMESTAMPTZ '2024-10-07 00:00:00+00') // 600000000 + i AS slot
           FROM (SELECT DISTINCT device, display_name FROM m), range(2160) AS r(i)),
     f AS (SELECT g.*, pm25_scaled, rh, temp_c
           FROM g LEFT JOIN m ON g.device = m.device AND g.display_name IS NOT DISTINCT FROM m.display_name AND g.slot = m.slot),
     n AS (SELECT *,
         last_value(CASE WHEN pm25_scaled IS NOT NULL THEN {'slot': slot, 'v': pm25_scaled} END IGNORE NULLS) OVER so_far AS pm25_scaled_1,
         first_value(CASE WHEN pm25_scaled IS NOT NULL THEN {'slot': slot, 'v': pm25_scaled} END IGNORE NULLS) OVER onward AS pm25_scaled_2,
         last_value(CASE WHEN rh IS NOT NULL THEN {'slot': slot, 'v': rh} END IGNORE NULLS) OVER so_far AS rh_1,
         first_value(CASE WHEN rh IS NOT NULL THEN {'slot': slot, 'v': rh} END IGNORE NULLS) OVER onward AS rh_2,
         last_value(CASE WHEN temp_c IS NOT NULL THEN {'slot': slot, 'v': temp_c} END IGNORE NULLS) OVER so_far AS temp_c_1,
         first_value(CASE WHEN temp_c IS NOT NULL THEN {'slot': slot, 'v': temp_c} END IGNORE NULLS) OVER onward AS temp_c_2
           FROM f
           WINDOW so_far AS (PARTITION BY device, display_name ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  onward AS (PARTITION BY device, display_name ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT device, display_name, make_timestamptz(slot * 600000000) AS time,
       coalesce(pm25_scaled, CASE WHEN pm25_scaled_2.slot > pm25_scaled_1.slot THEN pm25_scaled_1.v + (pm25_scaled_2.v - pm25_scaled_1.v) * (CAST(slot - pm25_scaled_1.slot AS DOUBLE) / (pm25_scaled_2.slot - pm25_scaled_1.slot)) END) AS pm25_scaled,
       coalesce(rh, CASE WHEN rh_2.slot > rh_1.slot THEN rh_1.v + (rh_2.v - rh_1.v) * (CAST(slot - rh_1.slot AS DOUBLE) / (rh_2.slot - rh_1.slot)) END) AS rh,
       coalesce(temp_c, CASE WHEN temp_c_2.slot > temp_c_1.slot THEN temp_c_1.v + (temp_c_2.v - temp_c_1.v) * (CAST(slot - temp_c_1.slot AS DOUBLE) / (temp_c_2.slot - temp_c_1.slot)) END) AS temp_c
FROM n
