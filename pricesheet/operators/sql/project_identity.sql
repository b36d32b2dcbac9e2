-- Positions of the identity columns per sheet.
WITH names AS (
  SELECT sheet_id, col_no, header, CASE WHEN occ = 0 THEN t ELSE t || '.' || occ END AS name
  FROM (SELECT sheet_id, col_no, header, t, row_number() OVER (PARTITION BY sheet_id, t ORDER BY col_no) - 1 AS occ
        FROM (SELECT sheet_id, col_no, header,
                     CASE WHEN header IS NULL OR header = '' THEN 'Unnamed: ' || col_no ELSE header END AS t
              FROM sheet_headers))
)
SELECT sheet_id,
  min(CASE WHEN name = 'PIP Code' THEN col_no END) AS key_col,
  min(CASE WHEN name = 'Product Name' THEN col_no END) AS name_col,
  min(CASE WHEN name = 'Pack Size' THEN col_no END) AS pack_col
FROM names GROUP BY sheet_id
