-- Sheets without header rows or without an exact key column.
WITH names AS (
  SELECT sheet_id, col_no, header, CASE WHEN occ = 0 THEN t ELSE t || '.' || occ END AS name
  FROM (SELECT sheet_id, col_no, header, t, row_number() OVER (PARTITION BY sheet_id, t ORDER BY col_no) - 1 AS occ
        FROM (SELECT sheet_id, col_no, header,
                     CASE WHEN header IS NULL OR header = '' THEN 'Unnamed: ' || col_no ELSE header END AS t
              FROM sheet_headers))
)
SELECT f.sheet_id, f.file_name,
  CASE WHEN s.has_key IS NULL THEN 'no header row' ELSE 'missing key column' END AS reason
FROM sheet_files f
LEFT JOIN (SELECT sheet_id, bool_or(name = 'PIP Code') AS has_key FROM names GROUP BY sheet_id) s USING (sheet_id)
WHERE s.has_key IS NULL OR NOT s.has_key
