-- Whether each mapping row's normalised notes hold an exclusion keyword.
SELECT map_no,
  contains(n, 'ref only') OR contains(n, 'reference') OR contains(n, 'derived') OR contains(n, 'duplicate')
  OR contains(n, 'do not stage') OR contains(n, 'not part of staging') OR contains(n, 'exclude') AS excluded
FROM (SELECT map_no, lower(regexp_replace(coalesce(notes, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS n FROM column_map)
