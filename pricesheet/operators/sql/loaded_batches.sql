-- Batches of the warehouse quote table, flagging those loaded more than once.
WITH per_row AS (
  SELECT batch_id, quoted_on, count(*) AS k FROM quote_history
  GROUP BY pip_code, product_name, pack_size, supplier, channel, source_column, valid_from, quoted_on, batch_id, quoted_price
)
SELECT batch_id, min(quoted_on) AS quoted_on, sum(k)::BIGINT AS n_rows, count(*) AS n_distinct,
  (sum(k) >= 2 * count(*)) AND bool_and(k % 2 = 0) AS loaded_twice
FROM per_row GROUP BY batch_id
