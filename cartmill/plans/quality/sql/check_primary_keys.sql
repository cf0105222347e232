SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'shop_customers' AS table_name, customer_id AS key_value FROM shop_customers
    UNION ALL SELECT 'shop_products', product_id FROM shop_products
    UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
    UNION ALL SELECT 'shop_reviews', review_id FROM shop_reviews
    UNION ALL SELECT 'shop_shipments', shipment_id FROM shop_shipments
    UNION ALL SELECT 'incoming_customers', entry_id FROM incoming_customers
    UNION ALL SELECT 'incoming_products', entry_id FROM incoming_products
    UNION ALL SELECT 'incoming_orders', entry_id FROM incoming_orders
    UNION ALL SELECT 'incoming_order_items', entry_id FROM incoming_order_items
    UNION ALL SELECT 'incoming_reviews', entry_id FROM incoming_reviews
    UNION ALL SELECT 'incoming_shipments', entry_id FROM incoming_shipments
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
