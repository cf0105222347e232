SELECT 'customers' AS entity, customer_id AS entity_id FROM shop_customers
UNION ALL SELECT 'products', product_id FROM shop_products
UNION ALL SELECT 'orders', order_id FROM shop_orders
