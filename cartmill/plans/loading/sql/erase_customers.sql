WITH people AS (
    SELECT customer_id FROM shop_customers SEMI JOIN incoming_customers USING (email)
), their_orders AS (
    SELECT order_id FROM shop_orders SEMI JOIN people USING (customer_id)
), fates (table_name, deleted) AS (
    SELECT 'shop_customers', customer_id IN (FROM people) FROM shop_customers
    UNION ALL SELECT 'shop_products', false FROM shop_products
    UNION ALL SELECT 'shop_orders', customer_id IN (FROM people) FROM shop_orders
    UNION ALL SELECT 'shop_order_items', order_id IN (FROM their_orders) FROM shop_order_items
    UNION ALL SELECT 'shop_reviews', customer_id IN (FROM people) FROM shop_reviews
    UNION ALL SELECT 'shop_shipments', order_id IN (FROM their_orders) FROM shop_shipments
    UNION ALL SELECT unnest([
        'shop_customers', 'shop_products', 'shop_orders', 'shop_order_items', 'shop_reviews',
        'shop_shipments'
    ]), NULL
)
SELECT table_name, count(deleted) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (NOT deleted) AS rows_after
FROM fates
GROUP BY table_name
