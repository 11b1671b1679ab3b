-- Reference values that equal no key of their target, with the number of keys
-- that are alike but for case, outer spaces and leading zeros.
WITH refs AS (
    SELECT 'commitments.material' AS source, material AS value, 'material' AS kind FROM commitments
    UNION ALL SELECT 'order_lines.material', material, 'material' FROM order_lines
    UNION ALL SELECT 'commitments.plant', plant, 'plant' FROM commitments
    UNION ALL SELECT 'order_lines.plant', plant, 'plant' FROM order_lines
    UNION ALL SELECT 'commitments.account', account, 'account' FROM commitments
    UNION ALL SELECT 'order_lines.account', account, 'account' FROM order_lines
    UNION ALL SELECT 'commitments.analyst_id', analyst_id, 'user' FROM commitments
    UNION ALL SELECT 'commitments.note', split_part(note, '_', 4), 'user' FROM commitments
              WHERE length(note) - length(replace(note, '_', '')) = 3
),
targets AS (
    SELECT DISTINCT 'material' AS kind, material AS key FROM material_catalog
    UNION SELECT 'plant', plant FROM plants
    UNION SELECT 'account', account FROM customer_master
    UNION SELECT 'user', user_id FROM employees
),
failing AS (
    SELECT source, value, kind, count(*) AS n_rows
    FROM refs r
    WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.kind = r.kind AND t.key = r.value)
    GROUP BY ALL
)
SELECT source, value, n_rows AS rows, count(key) AS candidates,
       CASE WHEN count(key) = 1 THEN min(key) END AS repaired_to
FROM failing f
LEFT JOIN targets t
  ON t.kind = f.kind
 AND ltrim(translate(trim(f.value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0') <> ''
 AND ltrim(translate(trim(f.value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0')
   = ltrim(translate(trim(t.key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0')
GROUP BY source, value, n_rows
