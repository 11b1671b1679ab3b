-- Routed commitments with their attributed sold and missed quantities and
-- order counts: a plain interval join on the sale level's key, grouped by
-- every commitment column (identical rows collapse, their sums multiply).
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_from, '[0-9]{8}') THEN try_strptime(date_from, '%Y%m%d')::DATE END AS start_date,
           CASE WHEN regexp_full_match(date_to, '[0-9]{8}') THEN try_strptime(date_to, '%Y%m%d')::DATE END AS end_date
    FROM commitments
),
scoped AS (
    SELECT commitment_id, status, material, plant, qty, reason_code, reason_text, date_from, date_to,
           analyst_id,
           CASE WHEN reason_code IN (90014, 90019) THEN NULL ELSE account END AS account,
           note, changed_at, start_date, end_date, CAST(year(start_date) AS INTEGER) AS start_year
    FROM dated
    WHERE reason_code IN (90003, 90005, 90012, 90013, 90019)
      AND starts_with(plant, 'A')
      AND year(start_date) >= year(DATE '{as_of}') - 2
      AND length(note) - length(replace(note, '_', '')) = 3
),
routed AS (
    SELECT * FROM (
        SELECT s.*,
               CASE WHEN s.reason_code IN (90014, 90019) THEN NULL ELSE c.account_group END AS account_group,
               CASE WHEN s.reason_code IN (90014, 90019) THEN 'MAT_PLANT'
                    WHEN s.reason_code IN (90003, 90005, 90012, 90013) AND c.account_group IS NOT NULL THEN 'TRACK_CODE'
                    WHEN s.reason_code IN (90003, 90005, 90012, 90013) AND s.account IS NOT NULL THEN 'SOLD_TO'
               END AS sale_level
        FROM scoped s
        LEFT JOIN (SELECT account, account_group FROM customer_accounts WHERE sales_org = 'CAN') c
          ON s.account = c.account
    ) WHERE sale_level IS NOT NULL
),
rollup AS (
    SELECT material, plant, account_group, account, order_date, order_id, reject_reason, sum(qty) AS qty
    FROM order_lines
    WHERE doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU') AND sales_org = '2900'
      AND ship_cond IN ('WC', 'CO', 'SH')
      AND fiscal_year >= year(DATE '{as_of}') - 2
      AND (reject_reason IS NULL OR reject_reason IN ('30', '32', '35', '65'))
    GROUP BY material, plant, account_group, account, order_date, order_id, reject_reason
)
SELECT j.*,
       CAST(coalesce(sum(CASE WHEN r.reject_reason IS NULL THEN r.qty ELSE 0 END), 0) AS DECIMAL(38, 3)) AS sold_qty,
       CAST(count(DISTINCT r.order_id) AS BIGINT) AS order_count,
       CAST(coalesce(sum(CASE WHEN r.reject_reason IS NOT NULL THEN r.qty ELSE 0 END), 0) AS DECIMAL(38, 3)) AS missed_qty
FROM routed j
LEFT JOIN rollup r
  ON j.material = r.material
 AND r.order_date BETWEEN j.start_date AND j.end_date
 AND ((j.sale_level = 'MAT_PLANT' AND j.plant = r.plant)
   OR (j.sale_level = 'TRACK_CODE' AND j.account_group = r.account_group)
   OR (j.sale_level = 'SOLD_TO' AND j.account = r.account))
GROUP BY ALL
