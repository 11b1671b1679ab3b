-- In-scope commitments with the masked account, its customer group and the
-- sale level they are judged by; unroutable rows dropped.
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
    SELECT s.*,
           CASE WHEN s.reason_code IN (90014, 90019) THEN NULL ELSE c.account_group END AS account_group,
           CASE WHEN s.reason_code IN (90014, 90019) THEN 'MAT_PLANT'
                WHEN s.reason_code IN (90003, 90005, 90012, 90013) AND c.account_group IS NOT NULL THEN 'TRACK_CODE'
                WHEN s.reason_code IN (90003, 90005, 90012, 90013) AND s.account IS NOT NULL THEN 'SOLD_TO'
           END AS sale_level
    FROM scoped s
    LEFT JOIN (SELECT account, account_group FROM customer_accounts WHERE sales_org = 'CAN') c
      ON s.account = c.account
)
SELECT * FROM routed WHERE sale_level IS NOT NULL
