-- Sheet columns the mapping does not name exactly.
WITH names AS (
  SELECT sheet_id, col_no, header, CASE WHEN occ = 0 THEN t ELSE t || '.' || occ END AS name
  FROM (SELECT sheet_id, col_no, header, t, row_number() OVER (PARTITION BY sheet_id, t ORDER BY col_no) - 1 AS occ
        FROM (SELECT sheet_id, col_no, header,
                     CASE WHEN header IS NULL OR header = '' THEN 'Unnamed: ' || col_no ELSE header END AS t
              FROM sheet_headers))
)
SELECT n.sheet_id, n.col_no, n.name,
  EXISTS (SELECT 1 FROM column_map m WHERE lower(regexp_replace(m.header, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = lower(regexp_replace(n.name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) AS near_match
FROM names n WHERE n.name NOT IN (SELECT header FROM column_map WHERE header IS NOT NULL)
