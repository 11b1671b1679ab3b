-- Order lines equal in all thirteen columns (NULLs equal), with their number of copies.
SELECT order_id, material, plant, account, account_group, order_date, fiscal_year, qty,
       reject_reason, doc_type, sales_org, ship_cond, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM order_lines
GROUP BY ALL
HAVING count(*) >= 2
