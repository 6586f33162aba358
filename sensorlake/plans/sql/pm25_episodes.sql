-- Runs of consecutive hours with a mean PM2.5 above the Moderate band.
WITH h AS (SELECT dev_id AS device, epoch_us(time) // 3600000000 AS hour, avg(pm_2_5) AS pm25
           FROM env_points WHERE pm_2_5 IS NOT NULL GROUP BY ALL HAVING avg(pm_2_5) > 35.4),
     b AS (SELECT *, coalesce(hour - lag(hour) OVER w > 1, true) AS begins FROM h WINDOW w AS (PARTITION BY device ORDER BY hour)),
     r AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY device ORDER BY hour) AS run FROM b)
SELECT device, make_timestamptz(min(hour) * 3600000000) AS episode_start,
       make_timestamptz((max(hour) + 1) * 3600000000) AS episode_end,
       count(*) AS n_hours, avg(pm25) AS mean_pm25, max(pm25) AS peak_pm25
FROM r GROUP BY device, run
