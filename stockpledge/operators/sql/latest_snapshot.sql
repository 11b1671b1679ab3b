-- Newest snapshot week over all orgs, domestic org rows, with price per unit.
SELECT material, snapshot_week, price, price_unit,
       CASE WHEN price IS NULL OR price_unit IS NULL THEN NULL
            WHEN price_unit = 0 THEN 0.0
            ELSE price::DOUBLE / price_unit END AS unit_price,
       sales_status, status_from
FROM material_snapshots
WHERE snapshot_week = (SELECT max(snapshot_week) FROM material_snapshots)
  AND sales_org = '2900'
