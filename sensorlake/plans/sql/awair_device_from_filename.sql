-- Room-monitor device id from each export file name.
SELECT path, trim(regexp_replace(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.csv$', ''), '\([0-9]+\)', '', 'g')) AS device
FROM export_files WHERE folder = 'awair' AND ends_with(path, '.csv')
