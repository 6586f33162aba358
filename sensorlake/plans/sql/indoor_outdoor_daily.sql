-- Daily indoor PM2.5 beside the outdoor sensor's, with their ratio.
WITH i AS (SELECT device, CAST(timezone('America/New_York', time) AS DATE) AS date, avg(pm_2_5) AS indoor_pm25
           FROM stored_history WHERE NOT starts_with(device, '88439') GROUP BY device, date),
     o AS (SELECT CAST(timezone('America/New_York', time) AS DATE) AS date, avg(pm_2_5) AS outdoor_pm25
           FROM stored_history WHERE device = '88439' GROUP BY date)
SELECT device, date, indoor_pm25, outdoor_pm25,
       CASE WHEN outdoor_pm25 <> 0 THEN indoor_pm25 / outdoor_pm25 END AS io_ratio
FROM i LEFT JOIN o USING (date)
