WITH accounts AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS email_key,
           count(order_id) AS own_orders
    FROM shop_customers
    LEFT JOIN shop_orders USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id,
       email_key,
       min(customer_id) OVER twins AS main_customer_id,
       count(*) OVER twins AS account_count,
       CAST(sum(own_orders) OVER twins AS BIGINT) AS group_orders
FROM accounts
WHERE email_key <> ''
WINDOW twins AS (PARTITION BY email_key)
QUALIFY account_count > 1
