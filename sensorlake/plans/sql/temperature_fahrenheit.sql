-- Every server point's temperature in Fahrenheit.
SELECT dev_id AS device, time, temp_c, temp_c * 9 / 5 + 32 AS temp_f FROM env_points
