SELECT 'incoming_customers' AS table_name, entry_id, coalesce(created_at, received_at) AS row_time,
       CAST(NULL AS VARCHAR) AS status, CAST(created_at IS NULL AS INT) AS defaults_used
FROM incoming_customers
UNION
SELECT 'incoming_products', entry_id, coalesce(created_at, received_at),
       NULL, CAST(created_at IS NULL AS INT)
FROM incoming_products
WHERE product_id IS NULL
UNION
SELECT 'incoming_orders', entry_id, coalesce(order_date, received_at),
       coalesce(status, 'pending'), CAST(order_date IS NULL AS INT) + CAST(status IS NULL AS INT)
FROM incoming_orders
UNION
SELECT 'incoming_reviews', entry_id, coalesce(review_date, received_at),
       NULL, CAST(review_date IS NULL AS INT)
FROM incoming_reviews
UNION
SELECT 'incoming_shipments', entry_id, NULL,
       coalesce(status, 'in_transit'), CAST(status IS NULL AS INT)
FROM incoming_shipments
