WITH winners AS (
    SELECT entry_id, first_name, last_name, email, coalesce(created_at, received_at) AS created_at
    FROM incoming_customers
    WHERE length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 100
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY entry_id DESC) = 1
)
SELECT customer_id,
       coalesce(winners.first_name, stored.first_name) AS first_name,
       coalesce(winners.last_name, stored.last_name) AS last_name,
       email,
       stored.created_at,
       if(winners.first_name <> stored.first_name OR winners.last_name <> stored.last_name,
          'updated', 'unchanged') AS outcome
FROM shop_customers stored
LEFT JOIN winners USING (email)
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM shop_customers)
           + row_number() OVER (ORDER BY entry_id),
       first_name, last_name, email, created_at, 'inserted'
FROM winners
ANTI JOIN shop_customers USING (email)
