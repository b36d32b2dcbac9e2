-- The last alias row of every exact header (ties on the ordinal: filled, then larger text, wins).
SELECT header, alias_no, alias_supplier, alias_channel FROM (
  SELECT *, row_number() OVER (PARTITION BY header ORDER BY alias_no DESC, alias_supplier DESC NULLS LAST, alias_channel DESC NULLS LAST) AS rn
  FROM supplier_alias WHERE header IS NOT NULL)
WHERE rn = 1
