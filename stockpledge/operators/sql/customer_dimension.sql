-- Accounts of the domestic customer org, not deduplicated.
SELECT account, account_name, account_group, account_group_name
FROM customer_accounts
WHERE sales_org = 'CAN'
