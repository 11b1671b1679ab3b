-- The first day on which a commitment's sales reach its quantity: every sale is
-- listed with every commitment that it matches, then added up day by day.
WITH newest AS (
    SELECT * FROM commitments
    QUALIFY row_number() OVER (PARTITION BY commitment_id ORDER BY
        changed_at DESC NULLS LAST, status DESC NULLS LAST, material DESC NULLS LAST, plant DESC NULLS LAST,
        qty DESC NULLS LAST, reason_code DESC NULLS LAST, reason_text DESC NULLS LAST, date_from DESC NULLS LAST,
        date_to DESC NULLS LAST, analyst_id DESC NULLS LAST, account DESC NULLS LAST, note DESC NULLS LAST) = 1
),
dated AS (
    SELECT commitment_id, material, plant, account, qty, reason_code = 90019 AS by_plant,
           CASE WHEN regexp_full_match(date_from, '[0-9]{8}') THEN try_strptime(date_from, '%Y%m%d')::DATE END AS first_day,
           CASE WHEN regexp_full_match(date_to, '[0-9]{8}') THEN try_strptime(date_to, '%Y%m%d')::DATE END AS last_day
    FROM newest
    WHERE reason_code IN (90003, 90005, 90012, 90013, 90019) AND qty > 0
      AND starts_with(plant, 'A') AND length(note) - length(replace(note, '_', '')) = 3
),
routed AS (
    SELECT DISTINCT d.*, c.account_group,
           CASE WHEN by_plant THEN 'MAT_PLANT' WHEN c.account_group IS NOT NULL THEN 'TRACK_CODE' ELSE 'SOLD_TO' END AS sale_level
    FROM dated d
    LEFT JOIN customer_accounts c ON c.sales_org = 'CAN' AND c.account = d.account AND NOT by_plant
    WHERE year(first_day) >= year(DATE '{as_of}') - 2 AND (by_plant OR d.account IS NOT NULL)
),
sales AS (
    SELECT material, plant, account_group, account, order_date, reject_reason IS NULL AS sold, sum(qty) AS amount
    FROM order_lines
    WHERE doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU') AND sales_org = '2900' AND ship_cond IN ('WC', 'CO', 'SH')
      AND fiscal_year >= year(DATE '{as_of}') - 2
      AND (reject_reason IS NULL OR reject_reason IN ('30', '32', '35', '65'))
    GROUP BY ALL
),
matched AS (
    SELECT r.commitment_id, r.account_group, r.qty, s.order_date, s.sold, s.amount
    FROM routed r
    JOIN sales s ON r.material = s.material AND s.order_date BETWEEN r.first_day AND r.last_day
     AND CASE r.sale_level WHEN 'MAT_PLANT' THEN r.plant = s.plant
                           WHEN 'TRACK_CODE' THEN r.account_group = s.account_group
                           ELSE r.account = s.account END
),
running AS (
    SELECT *, sum(CASE WHEN sold THEN amount END) OVER (PARTITION BY commitment_id, account_group ORDER BY order_date) AS so_far
    FROM matched
),
reached AS (
    SELECT commitment_id, account_group, min(order_date) AS sold_out_on
    FROM running WHERE so_far >= qty
    GROUP BY ALL
)
SELECT r.commitment_id, r.account_group, r.sale_level, r.qty, o.sold_out_on,
       date_diff('day', r.first_day, o.sold_out_on) AS days_to_sell_out,
       CASE WHEN o.sold_out_on IS NOT NULL THEN coalesce((
           SELECT sum(m.amount) FROM matched m
           WHERE m.commitment_id = r.commitment_id AND m.account_group IS NOT DISTINCT FROM r.account_group
             AND NOT m.sold AND m.order_date > o.sold_out_on), 0) END AS missed_after
FROM routed r
LEFT JOIN reached o ON o.commitment_id = r.commitment_id AND o.account_group IS NOT DISTINCT FROM r.account_group
