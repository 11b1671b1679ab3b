-- Rejected (missed) quantity and distinct orders per material and reject
-- reason, over the order roll-up of the recent fiscal years.
WITH rollup AS (
    SELECT material, plant, account_group, account, order_date, order_id, reject_reason, sum(qty) AS qty
    FROM order_lines
    WHERE doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU') AND sales_org = '2900'
      AND ship_cond IN ('WC', 'CO', 'SH')
      AND fiscal_year >= year(DATE '{as_of}') - 2
      AND reject_reason IN ('30', '32', '35', '65')
    GROUP BY material, plant, account_group, account, order_date, order_id, reject_reason
)
SELECT material, reject_reason,
       CAST(coalesce(sum(qty), 0) AS DECIMAL(38, 3)) AS missed_qty,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM rollup
GROUP BY material, reject_reason
