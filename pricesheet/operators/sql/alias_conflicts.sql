-- Headers with two or more alias rows and the winning row.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY header ORDER BY alias_no DESC, alias_supplier DESC NULLS LAST, alias_channel DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY header) AS n_rows
  FROM supplier_alias WHERE header IS NOT NULL
),
d AS (
  SELECT header, count(*) AS n_distinct FROM (SELECT DISTINCT header, alias_supplier, alias_channel FROM ranked) GROUP BY header
)
SELECT r.header, r.n_rows, d.n_distinct, r.alias_no AS winning_alias_no, r.alias_supplier AS winning_supplier, r.alias_channel AS winning_channel
FROM ranked r JOIN d USING (header) WHERE r.rn = 1 AND r.n_rows >= 2
