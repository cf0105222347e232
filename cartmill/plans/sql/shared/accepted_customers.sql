SELECT entry_id, first_name, last_name, email, coalesce(created_at, received_at) AS created_at
FROM incoming_customers
WHERE length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 100
  AND email NOT IN (SELECT email FROM shop_customers)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY entry_id) = 1
