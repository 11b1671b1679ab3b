-- Per material with stock or trailing demand: network stock, trailing demand
-- and orders, months of supply (sentinel 999999 for stock without demand)
-- and the excess flag. Rounding is done in integers, half away from zero.
WITH network AS (
    SELECT material,
           coalesce(sum(CASE WHEN on_hand - open_orders - open_deliveries < 0 THEN 0
                             ELSE on_hand - open_orders - open_deliveries END), 0) AS n
    FROM stock_positions WHERE starts_with(plant, 'A') GROUP BY material
),
demand12 AS (
    SELECT material, sum(qty) AS d, count(DISTINCT order_id) AS o
    FROM order_lines
    WHERE doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU') AND sales_org = '2900'
      AND ship_cond IN ('WC', 'CO', 'SH') AND reject_reason IS NULL
      AND order_date >= (DATE '{as_of}' - INTERVAL 12 MONTH)::DATE
    GROUP BY material
),
both_sides AS (
    SELECT coalesce(a.material, b.material) AS material,
           coalesce(a.n, 0) AS n, coalesce(b.d, 0) AS d, coalesce(b.o, 0) AS o
    FROM network a FULL JOIN demand12 b ON a.material = b.material
),
mos AS (
    SELECT *,
           CASE WHEN n > 0 AND d = 0 THEN 999999
                WHEN d = 0 THEN 0
                ELSE sign(n * d) * ((240 * abs((n * 1000)::HUGEINT) + abs((d * 1000)::HUGEINT))
                                    // (2 * abs((d * 1000)::HUGEINT))) / 10.0 END AS m
    FROM both_sides
)
SELECT material, CAST(n AS DECIMAL(38, 3)) AS network_available, CAST(d AS DECIMAL(38, 3)) AS trailing_qty,
       CAST(o AS BIGINT) AS trailing_orders, CAST(m AS DECIMAL(38, 1)) AS months_of_supply,
       CASE WHEN m = 999999 THEN 'EXCESS' ELSE 'HEALTHY' END AS excess_flag
FROM mos
