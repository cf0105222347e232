SELECT table_name, order_ref, product_id, count(*) AS line_count
FROM (
    SELECT 'shop_order_items' AS table_name, order_id AS order_ref, product_id FROM shop_order_items
    UNION ALL
    SELECT 'incoming_order_items', order_entry_id, product_id
    FROM (SELECT DISTINCT * FROM incoming_order_items)
)
GROUP BY table_name, order_ref, product_id
HAVING order_ref IS NULL OR product_id IS NULL OR count(*) > 1
