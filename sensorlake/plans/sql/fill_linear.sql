-- Hourly PM2.5 means on a complete grid, gaps interpolated linearly between valued neighbours.
WITH pts AS (SELECT dev_id AS device, time, pm_2_5 FROM env_points WHERE time >= TIMESTAMPTZ '2024-10-07 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-14 00:00:00+00'),
means AS (SELECT device, timezone('UTC', make_timestamp((epoch_us(time) // 3600000000) * 3600000000)) AS time, avg(pm_2_5) AS value FROM pts GROUP BY ALL),
grid AS (SELECT d.device, timezone('UTC', t.range) AS time
         FROM (SELECT DISTINCT device FROM pts) d,
              range(TIMESTAMP '2024-10-07 00:00:00', TIMESTAMP '2024-10-14 00:00:00', INTERVAL 1 HOUR) t),
filled AS (SELECT device, time, value FROM grid LEFT JOIN means USING (device, time))
, nb AS (
  SELECT device, time, value,
    last_value(value IGNORE NULLS) OVER w_prev AS v1,
    last_value(CASE WHEN value IS NOT NULL THEN epoch_us(time) END IGNORE NULLS) OVER w_prev AS b1,
    first_value(value IGNORE NULLS) OVER w_next AS v2,
    first_value(CASE WHEN value IS NOT NULL THEN epoch_us(time) END IGNORE NULLS) OVER w_next AS b2
  FROM filled
  WINDOW w_prev AS (PARTITION BY device ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY device ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT device, time,
       coalesce(value, CASE WHEN b2 > b1 THEN v1 + (v2 - v1) * CAST(epoch_us(time) - b1 AS DOUBLE) / CAST(b2 - b1 AS DOUBLE) END) AS value
FROM nb
