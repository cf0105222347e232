SELECT product_id, name, CAST(sum(quantity) AS BIGINT) AS total_units_sold
FROM shop_order_items
JOIN shop_products USING (product_id)
GROUP BY ALL
ORDER BY total_units_sold DESC, product_id
LIMIT 10
