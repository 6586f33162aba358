-- Canonical name of every non-empty header column of every CSV export file.
WITH f AS (
  SELECT path, folder, string_split(coalesce(header, ''), ',') AS raw
  FROM export_files WHERE ends_with(path, '.csv')
), n AS (
  SELECT path, folder, CASE WHEN raw[len(raw)] = '' THEN list_slice(raw, 1, len(raw) - 1) ELSE raw END AS names FROM f
), e AS (
  SELECT path, folder, unnest(names) AS source, generate_subscripts(names, 1) AS position FROM n
)
SELECT path, CAST(position AS INTEGER) AS position, source,
  CASE
    WHEN folder = 'awair' AND source = 'timestamp(America/New_York)' THEN 'time'
    WHEN folder = 'awair' AND source = 'score' THEN 'aqi'
    WHEN folder = 'awair' AND source = 'temp(°F)' THEN 'temp_f'
    WHEN folder = 'awair' AND source = 'humid' THEN 'rh'
    WHEN folder = 'awair' AND source = 'pm25' THEN 'pm_2_5'
    WHEN folder = 'awair' AND source = 'pm10' THEN 'pm_10'
    WHEN folder = 'purpleair' AND source = 'time_stamp' THEN 'time'
    WHEN folder = 'purpleair' AND source = 'temperature' THEN 'temp_f'
    WHEN folder = 'purpleair' AND source = 'humidity' THEN 'rh'
    WHEN folder = 'purpleair' AND source = 'pm2.5_alt' THEN 'pm_2_5'
    WHEN folder = 'mcci' AND source = 'tempC' THEN 'temp_f'
    WHEN folder = 'mcci' AND source = 'pm.2.5' THEN 'pm_2_5'
    WHEN folder = 'mcci' AND source = 'pm.10' THEN 'pm_10'
    WHEN folder = 'mcci' AND source = 'pm.1.0' THEN 'pm_1_0'
    WHEN folder = 'mcci' AND source = 'TVOC' THEN 'tvoc'
    WHEN folder = 'mcci' AND source = 'tDewC' THEN 't_dew_c'
    WHEN folder = 'mcci' AND source = 'vBat' THEN 'v_bat'
    ELSE lower(replace(source, '.', '_'))
  END AS canonical
FROM e
WHERE source <> ''
