SELECT line.entry_id, order_id, product_id, quantity, customer_id, order_date,
       quantity * CAST(price AS DECIMAL(38, 2)) AS amount
FROM incoming_order_items line
JOIN accepted_orders parent ON line.order_entry_id = parent.entry_id
JOIN shop_products USING (product_id)
WHERE quantity > 0
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY line.entry_id) = 1
