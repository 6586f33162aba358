-- Silences longer than one hour between consecutive distinct point times of a device.
WITH t AS (SELECT DISTINCT dev_id AS device, time FROM env_points),
p AS (SELECT device, lag(time) OVER (PARTITION BY device ORDER BY time) AS gap_start, time AS gap_end FROM t)
SELECT device, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
