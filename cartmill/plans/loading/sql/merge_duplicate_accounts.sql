WITH accounts AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS email_key
    FROM shop_customers
)
SELECT customer_id,
       min(customer_id) OVER (PARTITION BY email_key) AS main_customer_id,
       (SELECT count(*) FROM shop_orders WHERE customer_id = accounts.customer_id) AS orders_moved,
       (SELECT count(*) FROM shop_reviews WHERE customer_id = accounts.customer_id) AS reviews_moved
FROM accounts
WHERE email_key <> ''
QUALIFY customer_id <> main_customer_id
