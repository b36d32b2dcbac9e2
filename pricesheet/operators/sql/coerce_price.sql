-- Every non-null price cell with its parsed price.
WITH names AS (
  SELECT sheet_id, col_no, header, CASE WHEN occ = 0 THEN t ELSE t || '.' || occ END AS name
  FROM (SELECT sheet_id, col_no, header, t, row_number() OVER (PARTITION BY sheet_id, t ORDER BY col_no) - 1 AS occ
        FROM (SELECT sheet_id, col_no, header,
                     CASE WHEN header IS NULL OR header = '' THEN 'Unnamed: ' || col_no ELSE header END AS t
              FROM sheet_headers))
), classified AS (
  SELECT map_no, header, notes,
    CASE WHEN contains(n, 'ref only') OR contains(n, 'reference') OR contains(n, 'derived') OR contains(n, 'duplicate')
              OR contains(n, 'do not stage') OR contains(n, 'not part of staging') OR contains(n, 'exclude') THEN 'Reference/Derived'
         WHEN contains(b, 'master') OR contains(b, 'dm') THEN 'Master/DM+D'
         WHEN contains(b, 'order') AND contains(b, 'qty') THEN 'Order Qty'
         WHEN contains(b, 'supplier') OR contains(b, 'price') THEN 'Supplier/Price'
         WHEN contains(b, 'reference') OR contains(b, 'derived') THEN 'Reference/Derived'
         ELSE 'Other/Meta' END AS final_bucket
  FROM (SELECT map_no, header, notes,
               lower(regexp_replace(coalesce(bucket, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS b,
               lower(regexp_replace(coalesce(notes, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS n
        FROM column_map)
), price_columns AS (
  SELECT n.sheet_id, n.name AS header, n.col_no, min(c.map_no) AS map_no
  FROM names n JOIN classified c ON c.header = n.name
  WHERE c.final_bucket = 'Supplier/Price'
  GROUP BY 1, 2, 3
), price_values AS (
  SELECT DISTINCT c.sheet_id, c.row_no, p.header, c.cell AS raw
  FROM sheet_cells c JOIN price_columns p ON p.sheet_id = c.sheet_id AND p.col_no = c.col_no
  WHERE c.cell NOT IN ('', '#N/A', '#N/A N/A', '#NA', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
),
parsed AS (
  SELECT *, regexp_replace(replace(raw, ',', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM price_values
),
priced AS (
  SELECT *, regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS plain,
         TRY_CAST(t AS DOUBLE) AS v FROM parsed
)
SELECT sheet_id, row_no, header, raw, CASE WHEN plain AND isfinite(v) THEN v END AS price FROM priced
