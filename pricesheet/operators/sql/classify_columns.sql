-- Final bucket of every mapping row.
WITH classified AS (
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
)
SELECT map_no, header, final_bucket FROM classified
