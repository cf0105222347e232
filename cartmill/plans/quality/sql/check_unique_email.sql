SELECT email,
       count(customer_id) AS stored_count,
       count(entry_id) AS incoming_count,
       min(entry_id) AS first_entry_id
FROM (
    SELECT email, customer_id FROM shop_customers
    UNION BY NAME
    SELECT email, entry_id FROM incoming_customers
)
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
