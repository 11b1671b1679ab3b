-- Unrejected eligible quantity, lines and distinct orders per material and month.
SELECT material, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(coalesce(sum(qty), 0) AS DECIMAL(38, 3)) AS sold_qty,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM order_lines
WHERE doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU') AND sales_org = '2900'
  AND ship_cond IN ('WC', 'CO', 'SH') AND reject_reason IS NULL
GROUP BY 1, 2
