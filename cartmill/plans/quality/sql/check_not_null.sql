WITH required (table_name, entry_count, filled) AS (
    SELECT 'incoming_customers', count(*), MAP {
        'first_name': count(first_name), 'last_name': count(last_name), 'email': count(email)
    } FROM (SELECT DISTINCT * FROM incoming_customers)
    UNION ALL
    SELECT 'incoming_products', count(*), MAP {'name': count(name), 'price': count(price)}
    FROM (SELECT DISTINCT * FROM incoming_products WHERE product_id IS NULL)
    UNION ALL
    SELECT 'incoming_orders', count(*), MAP {'customer_id': count(customer_id)}
    FROM (SELECT DISTINCT * FROM incoming_orders)
    UNION ALL
    SELECT 'incoming_order_items', count(*), MAP {
        'order_entry_id': count(order_entry_id),
        'product_id': count(product_id),
        'quantity': count(quantity)
    } FROM (SELECT DISTINCT * FROM incoming_order_items)
    UNION ALL
    SELECT 'incoming_reviews', count(*), MAP {
        'customer_id': count(customer_id), 'product_id': count(product_id)
    } FROM (SELECT DISTINCT * FROM incoming_reviews)
    UNION ALL
    SELECT 'incoming_shipments', count(*), MAP {'order_id': count(order_id)}
    FROM (SELECT DISTINCT * FROM incoming_shipments)
)
SELECT table_name,
       unnest(map_keys(filled)) AS column_name,
       entry_count,
       entry_count - unnest(map_values(filled)) AS null_count
FROM required
