-- Every sale split equally among the commitments that claim it: each pair of a
-- sale and a commitment is listed once, and counted per sale.
WITH newest AS (
    SELECT * FROM commitments
    QUALIFY row_number() OVER (PARTITION BY commitment_id ORDER BY
        changed_at DESC NULLS LAST, status DESC NULLS LAST, material DESC NULLS LAST, plant DESC NULLS LAST,
        qty DESC NULLS LAST, reason_code DESC NULLS LAST, reason_text DESC NULLS LAST, date_from DESC NULLS LAST,
        date_to DESC NULLS LAST, analyst_id DESC NULLS LAST, account DESC NULLS LAST, note DESC NULLS LAST) = 1
),
dated AS (
    SELECT commitment_id, material, plant, account, reason_code = 90019 AS by_plant,
           CASE WHEN regexp_full_match(date_from, '[0-9]{8}') THEN try_strptime(date_from, '%Y%m%d')::DATE END AS first_day,
           CASE WHEN regexp_full_match(date_to, '[0-9]{8}') THEN try_strptime(date_to, '%Y%m%d')::DATE END AS last_day
    FROM newest
    WHERE reason_code IN (90003, 90005, 90012, 90013, 90019)
      AND starts_with(plant, 'A') AND length(note) - length(replace(note, '_', '')) = 3
),
claims AS (
    SELECT d.*, c.account_group
    FROM dated d
    LEFT JOIN customer_accounts c ON c.sales_org = 'CAN' AND c.account = d.account AND NOT by_plant
    WHERE year(first_day) >= year(DATE '{as_of}') - 2 AND (by_plant OR d.account IS NOT NULL)
),
sales AS (
    SELECT row_number() OVER () AS sale, *
    FROM (
        SELECT material, plant, account_group, account, order_date, order_id, reject_reason, sum(qty) AS qty
        FROM order_lines
        WHERE doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU') AND sales_org = '2900' AND ship_cond IN ('WC', 'CO', 'SH')
          AND fiscal_year >= year(DATE '{as_of}') - 2
          AND (reject_reason IS NULL OR reject_reason IN ('30', '32', '35', '65'))
        GROUP BY ALL
    ) WHERE qty IS NOT NULL
),
matched AS (
    SELECT DISTINCT sale, s.reject_reason, s.qty, c.commitment_id
    FROM sales s
    JOIN claims c ON c.material = s.material AND s.order_date BETWEEN c.first_day AND c.last_day
     AND CASE WHEN by_plant THEN c.plant = s.plant
              WHEN c.account_group IS NOT NULL THEN c.account_group = s.account_group
              ELSE c.account = s.account END
),
shares AS (
    SELECT commitment_id, reject_reason IS NULL AS sold, qty::DOUBLE / count(*) OVER (PARTITION BY sale) AS share
    FROM matched
)
SELECT commitment_id,
       round(coalesce(sum(share) FILTER (WHERE sold), 0), 6) AS sold_qty,
       round(coalesce(sum(share) FILTER (WHERE NOT sold), 0), 6) AS missed_qty
FROM (SELECT DISTINCT commitment_id FROM claims)
LEFT JOIN shares USING (commitment_id)
GROUP BY commitment_id
