-- Every data line of every CSV export file, one row per header name, read by its own file's header.
WITH f AS (
  SELECT path, string_split(coalesce(header, ''), ',') AS raw
  FROM export_files WHERE ends_with(path, '.csv')
), n AS (
  SELECT path, CASE WHEN raw[len(raw)] = '' THEN list_slice(raw, 1, len(raw) - 1) ELSE raw END AS names FROM f
), e AS (
  SELECT path, unnest(names) AS "column", generate_subscripts(names, 1) AS position FROM n
)
SELECT l.path, l.line_no, CAST(e.position AS INTEGER) AS position, e."column",
       string_split(l.line, ',')[e.position] AS value
FROM export_lines l JOIN e ON l.path = e.path
