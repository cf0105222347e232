-- Order lines whose order and product are stored, at the product's current price.
SELECT order_id, product_id, quantity, customer_id, order_date, status, category, price,
       CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month,
       quantity * CAST(price AS DECIMAL(38, 2)) AS amount
FROM shop_order_items
JOIN shop_orders USING (order_id)
JOIN shop_products USING (product_id)
