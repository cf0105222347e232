SELECT sum(quantity) / count(DISTINCT order_id) AS avg_items_per_order
FROM shop_order_items
JOIN shop_orders USING (order_id)
