WITH events (table_name, row_id, happened_at, subject, details) AS (
    SELECT 'shop_orders', order_id, order_date, [customer_id::TEXT], [] FROM shop_orders
    WHERE order_date IS NOT NULL
    UNION ALL
    SELECT 'shop_reviews', review_id, review_date, [customer_id::TEXT, product_id::TEXT],
           [rating::TEXT, comment]
    FROM shop_reviews
    UNION ALL
    SELECT 'shop_shipments', shipment_id, shipped_date, [order_id::TEXT, shipping_method],
           [delivery_date::TEXT, status]
    FROM shop_shipments
)
SELECT table_name, row_id, min(row_id) OVER twins AS first_id, count(*) OVER twins AS copies
FROM events
WINDOW twins AS (
    PARTITION BY table_name, happened_at, subject, CASE WHEN happened_at IS NULL THEN details END
)
QUALIFY row_id <> first_id
