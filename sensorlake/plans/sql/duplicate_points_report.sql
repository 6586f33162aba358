-- Repeated and conflicting points per device (null equals null).
WITH per_time AS (
  SELECT dev_id AS device, time, count(*) AS n,
         count(DISTINCT struct_pack(aqi := aqi, tvoc := tvoc, dust_0_3 := dust_0_3, dust_0_5 := dust_0_5, dust_1_0 := dust_1_0, dust_2_5 := dust_2_5, dust_5 := dust_5, dust_10 := dust_10, pm_1_0 := pm_1_0, pm_2_5 := pm_2_5, pm_10 := pm_10, temp_c := temp_c, rh := rh, t_dew_c := t_dew_c, v_bat := v_bat, boot := boot)) AS variants
  FROM env_points GROUP BY ALL
)
SELECT device, sum(n) AS n_rows, count(*) AS n_times, count(*) FILTER (WHERE n > 1) AS n_repeated,
       count(*) FILTER (WHERE variants > 1) AS n_conflicting
FROM per_time GROUP BY device
