WITH kept_customers AS (
    SELECT customer_id FROM shop_customers
    WHERE length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 100
), kept_products AS (
    SELECT product_id FROM shop_products
    WHERE length(name) <= 100 AND coalesce(length(category), 0) <= 50
), kept_orders AS (
    SELECT order_id FROM shop_orders JOIN kept_customers USING (customer_id)
    WHERE coalesce(length(status), 0) <= 20
), counts (table_name, rows_read, rows_loaded) AS (
    SELECT 'shop_customers', (SELECT count(*) FROM shop_customers), count(*) FROM kept_customers
    UNION ALL
    SELECT 'shop_products', (SELECT count(*) FROM shop_products), count(*) FROM kept_products
    UNION ALL
    SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), count(*) FROM kept_orders
    UNION ALL
    SELECT 'shop_order_items', (SELECT count(*) FROM shop_order_items), count(*)
    FROM shop_order_items JOIN kept_orders USING (order_id) JOIN kept_products USING (product_id)
    WHERE quantity > 0
    UNION ALL
    SELECT 'shop_reviews', (SELECT count(*) FROM shop_reviews), count(*)
    FROM shop_reviews JOIN kept_customers USING (customer_id) JOIN kept_products USING (product_id)
    WHERE rating IS NULL OR rating BETWEEN 1 AND 5
    UNION ALL
    SELECT 'shop_shipments', (SELECT count(*) FROM shop_shipments), count(*)
    FROM shop_shipments JOIN kept_orders USING (order_id)
    WHERE coalesce(length(shipping_method), 0) <= 50 AND coalesce(length(status), 0) <= 20
)
SELECT *, rows_read - rows_loaded AS rows_rejected FROM counts
