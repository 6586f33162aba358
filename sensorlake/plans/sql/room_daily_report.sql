-- Readings per room and local day, a room being the display name that the device last had.
WITH n AS (SELECT dev_id AS device, time, display_name AS room FROM env_points WHERE display_name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY dev_id, time ORDER BY received_at DESC, display_name DESC) = 1),
     h AS (SELECT s.*, n.room FROM stored_history AS s ASOF LEFT JOIN n ON s.device = n.device AND s.time >= n.time)
SELECT room, CAST(timezone('America/New_York', time) AS DATE) AS date, count(*) AS n_rows, count(DISTINCT device) AS n_devices,
       avg(pm_2_5) AS mean_pm25, avg(temp_f) AS mean_temp_f, avg(rh) AS mean_rh
FROM h GROUP BY ALL
