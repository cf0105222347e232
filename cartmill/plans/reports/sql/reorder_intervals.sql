SELECT order_id,
       customer_id,
       row_number() OVER history AS order_number,
       lag(order_id) OVER history AS previous_order_id,
       date_diff('microsecond', lag(order_date) OVER history, order_date) / 86400e6 AS gap_days
FROM shop_orders
WHERE order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
