-- Late arrivals and worst delay per device and New York local day of reading.
SELECT dev_id AS device, CAST(timezone('America/New_York', time) AS DATE) AS date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(time) > 3600000000) AS n_late,
       max(epoch_us(received_at) - epoch_us(time)) / 1e6 AS max_delay_seconds
FROM env_points GROUP BY ALL
