SELECT unnest(['write', 'read_back']) AS measured_at,
       count(*) AS row_count,
       count(*) - count(subtotal) AS null_subtotals,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
       coalesce(sum(item_id), 0)::DECIMAL(38, 0) AS item_id_sum,
       coalesce(sum(round(subtotal::DOUBLE, 2)::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue
FROM order_items
