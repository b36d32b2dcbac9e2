-- Distinct rows of the warehouse quote table.
SELECT DISTINCT pip_code, product_name, pack_size, supplier, channel, source_column, valid_from, quoted_on, batch_id, quoted_price
FROM quote_history
