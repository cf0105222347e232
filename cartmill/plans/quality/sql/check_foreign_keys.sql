WITH new_orders AS (SELECT DISTINCT * FROM incoming_orders),
new_lines AS (SELECT DISTINCT * FROM incoming_order_items),
new_reviews AS (SELECT DISTINCT * FROM incoming_reviews),
new_parcels AS (SELECT DISTINCT * FROM incoming_shipments),
pointers (table_name, column_name, id) AS (
    SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'order_id', order_id FROM shop_order_items
    UNION ALL SELECT 'shop_order_items', 'product_id', product_id FROM shop_order_items
    UNION ALL SELECT 'shop_reviews', 'customer_id', customer_id FROM shop_reviews
    UNION ALL SELECT 'shop_reviews', 'product_id', product_id FROM shop_reviews
    UNION ALL SELECT 'shop_shipments', 'order_id', order_id FROM shop_shipments
    UNION ALL SELECT 'incoming_orders', 'customer_id', customer_id FROM new_orders
    UNION ALL SELECT 'incoming_order_items', 'order_entry_id', order_entry_id FROM new_lines
    UNION ALL SELECT 'incoming_order_items', 'product_id', product_id FROM new_lines
    UNION ALL SELECT 'incoming_reviews', 'customer_id', customer_id FROM new_reviews
    UNION ALL SELECT 'incoming_reviews', 'product_id', product_id FROM new_reviews
    UNION ALL SELECT 'incoming_shipments', 'order_id', order_id FROM new_parcels
), parents (column_name, id) AS (
    SELECT 'customer_id', customer_id FROM shop_customers
    UNION ALL SELECT 'product_id', product_id FROM shop_products
    UNION ALL SELECT 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'order_entry_id', entry_id FROM incoming_orders
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM pointers
ANTI JOIN parents USING (column_name, id)
WHERE id IS NOT NULL
GROUP BY ALL
