-- Unique column names per sheet (sheets whose repeats never collide with another header).
WITH names AS (
  SELECT sheet_id, col_no, header, CASE WHEN occ = 0 THEN t ELSE t || '.' || occ END AS name
  FROM (SELECT sheet_id, col_no, header, t, row_number() OVER (PARTITION BY sheet_id, t ORDER BY col_no) - 1 AS occ
        FROM (SELECT sheet_id, col_no, header,
                     CASE WHEN header IS NULL OR header = '' THEN 'Unnamed: ' || col_no ELSE header END AS t
              FROM sheet_headers))
)
SELECT sheet_id, col_no, header, name FROM names
