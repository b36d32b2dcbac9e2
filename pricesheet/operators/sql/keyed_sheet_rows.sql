-- Body rows with a product key.
WITH names AS (
  SELECT sheet_id, col_no, header, CASE WHEN occ = 0 THEN t ELSE t || '.' || occ END AS name
  FROM (SELECT sheet_id, col_no, header, t, row_number() OVER (PARTITION BY sheet_id, t ORDER BY col_no) - 1 AS occ
        FROM (SELECT sheet_id, col_no, header,
                     CASE WHEN header IS NULL OR header = '' THEN 'Unnamed: ' || col_no ELSE header END AS t
              FROM sheet_headers))
), rows_ AS (
  SELECT v.sheet_id, v.row_no,
    nullif(regexp_replace(regexp_replace(max(CASE WHEN r.name = 'PIP Code' THEN v.value END), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([0-9]+)\.0$', '\1'), '') AS pip_code,
    max(CASE WHEN r.name = 'Product Name' THEN v.value END) AS product_name,
    max(CASE WHEN r.name = 'Pack Size' THEN v.value END) AS pack_size
  FROM (SELECT DISTINCT sheet_id, row_no, col_no, CASE WHEN cell IN ('', '#N/A', '#N/A N/A', '#NA', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE cell END AS value FROM sheet_cells) v
  LEFT JOIN (SELECT * FROM names WHERE name IN ('PIP Code', 'Product Name', 'Pack Size')) r
    ON r.sheet_id = v.sheet_id AND r.col_no = v.col_no
  GROUP BY 1, 2
)
SELECT * FROM rows_ WHERE pip_code IS NOT NULL
