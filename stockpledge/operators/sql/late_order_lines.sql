-- Order lines loaded more than seven whole days after their order date (UTC midnight).
SELECT order_id, material, order_date, loaded_at,
       CAST(floor((epoch(loaded_at) - epoch(order_date::TIMESTAMP)) / 86400) AS INTEGER) AS lag_days
FROM order_lines
WHERE floor((epoch(loaded_at) - epoch(order_date::TIMESTAMP)) / 86400) > 7
