-- Availability to promise per material over domestic plants, each stock row
-- floored at 0 before summing; a row with a NULL term adds nothing.
SELECT material,
       CAST(coalesce(sum(CASE WHEN on_hand - open_orders - open_deliveries < 0 THEN 0
                              ELSE on_hand - open_orders - open_deliveries END), 0) AS DECIMAL(38, 3))
         AS network_available
FROM stock_positions
WHERE starts_with(plant, 'A')
GROUP BY material
