-- New York wall clock, date, hour and UTC offset of every stored reading.
SELECT device, time, timezone('America/New_York', time) AS local_time, CAST(timezone('America/New_York', time) AS DATE) AS local_date, CAST(hour(timezone('America/New_York', time)) AS INTEGER) AS local_hour,
       CAST((epoch_us(timezone('UTC', timezone('America/New_York', time))) - epoch_us(time)) // 60000000 AS INTEGER) AS offset_minutes
FROM stored_history
