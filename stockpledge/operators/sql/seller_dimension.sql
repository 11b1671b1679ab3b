-- Distinct seller alignments in account-management segments.
SELECT DISTINCT account, seller_name, seller_id, seller_email,
       seller_manager_name, seller_manager_id, seller_manager_email
FROM seller_alignment
WHERE starts_with(segment, 'AM')
