-- Eligible order lines per key and order day, over all loads.
SELECT material, plant, account_group, account, order_date, fiscal_year, reject_reason,
       CAST(sum(qty) AS DECIMAL(38, 3)) AS qty,
       count(*) AS lines,
       list_sort(list(DISTINCT order_id)) AS order_ids
FROM order_lines
WHERE doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU') AND sales_org = '2900' AND ship_cond IN ('WC', 'CO', 'SH')
GROUP BY ALL
