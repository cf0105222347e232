WITH counts (table_name, rows_before, entries, rows_added) AS (
    SELECT 'shop_customers', (SELECT count(*) FROM shop_customers),
           count(DISTINCT entry_id), (SELECT count(*) FROM accepted_customers)
    FROM incoming_customers
    UNION ALL
    SELECT 'shop_products', (SELECT count(*) FROM shop_products),
           count(DISTINCT entry_id), (SELECT count(*) FROM accepted_products)
    FROM incoming_products WHERE product_id IS NULL
    UNION ALL
    SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
           count(DISTINCT entry_id), (SELECT count(*) FROM accepted_orders)
    FROM incoming_orders
    UNION ALL
    SELECT 'shop_order_items', (SELECT count(*) FROM shop_order_items),
           count(DISTINCT entry_id), (SELECT count(*) FROM accepted_lines)
    FROM incoming_order_items
    UNION ALL
    SELECT 'shop_reviews', (SELECT count(*) FROM shop_reviews),
           count(DISTINCT entry_id), (SELECT count(*) FROM accepted_reviews)
    FROM incoming_reviews
    UNION ALL
    SELECT 'shop_shipments', (SELECT count(*) FROM shop_shipments),
           count(DISTINCT entry_id), (SELECT count(*) FROM accepted_notices)
    FROM incoming_shipments
)
SELECT table_name, rows_before, rows_added,
       entries - rows_added AS rows_rejected, rows_before + rows_added AS rows_after
FROM counts
