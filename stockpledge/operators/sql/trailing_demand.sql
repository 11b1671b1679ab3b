-- Unrejected eligible quantity and distinct orders per material dated on or
-- after the evaluation date minus twelve months (no upper limit).
SELECT material,
       CAST(sum(qty) AS DECIMAL(38, 3)) AS trailing_qty,
       CAST(count(DISTINCT order_id) AS BIGINT) AS trailing_orders
FROM order_lines
WHERE doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU') AND sales_org = '2900'
  AND ship_cond IN ('WC', 'CO', 'SH') AND reject_reason IS NULL
  AND order_date >= (DATE '{as_of}' - INTERVAL 12 MONTH)::DATE
GROUP BY material
