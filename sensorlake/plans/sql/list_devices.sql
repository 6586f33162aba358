-- Devices offered for reports, in byte order.
SELECT DISTINCT device FROM stored_history WHERE NOT starts_with(device, '88439') ORDER BY device
