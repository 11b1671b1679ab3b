-- Eligible lines of the recent fiscal years, unrejected or rejected for a
-- missed-sale reason, summed per material, plant, group, account, date,
-- order and reject reason.
SELECT material, plant, account_group, account, order_date, order_id, reject_reason,
       CAST(sum(qty) AS DECIMAL(38, 3)) AS qty
FROM order_lines
WHERE doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU') AND sales_org = '2900'
  AND ship_cond IN ('WC', 'CO', 'SH')
  AND fiscal_year >= year(DATE '{as_of}') - 2
  AND (reject_reason IS NULL OR reject_reason IN ('30', '32', '35', '65'))
GROUP BY material, plant, account_group, account, order_date, order_id, reject_reason
