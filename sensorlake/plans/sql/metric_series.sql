-- Relative humidity series of every stored device.
SELECT device, time, rh AS value FROM stored_history
