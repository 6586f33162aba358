-- First and last reading, rows and New York local days with data of every stored device.
SELECT device, min(time) AS first_time, max(time) AS last_time, count(*) AS n_rows,
       count(DISTINCT CAST(timezone('America/New_York', time) AS DATE)) AS n_days
FROM stored_history
GROUP BY device
