SELECT customer_id,
       count(*) OVER (PARTITION BY customer_id) AS orders_count,
       lag(order_id) OVER history AS first_order_id,
       order_id AS second_order_id,
       order_date AS repeat_since
FROM shop_orders
JOIN shop_customers USING (customer_id)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
QUALIFY row_number() OVER history = 2
