WITH texts (table_name, entry_id, column_name, content, max_length) AS (
    SELECT 'incoming_customers', entry_id, 'first_name', first_name, 50 FROM incoming_customers
    UNION SELECT 'incoming_customers', entry_id, 'last_name', last_name, 50 FROM incoming_customers
    UNION SELECT 'incoming_customers', entry_id, 'email', email, 100 FROM incoming_customers
    UNION SELECT 'incoming_products', entry_id, 'name', name, 100 FROM incoming_products
    UNION SELECT 'incoming_products', entry_id, 'category', category, 50 FROM incoming_products
    UNION SELECT 'incoming_orders', entry_id, 'status', status, 20 FROM incoming_orders
    UNION SELECT 'incoming_shipments', entry_id, 'status', status, 20 FROM incoming_shipments
    UNION SELECT 'incoming_shipments', entry_id, 'shipping_method', shipping_method, 50
          FROM incoming_shipments
)
SELECT table_name, entry_id, column_name, CAST(length(content) AS INT) AS text_length, max_length
FROM texts
WHERE length(content) > max_length
