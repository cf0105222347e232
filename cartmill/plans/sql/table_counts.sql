SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items
UNION ALL SELECT 'shop_reviews', count(*) FROM shop_reviews
UNION ALL SELECT 'shop_shipments', count(*) FROM shop_shipments
