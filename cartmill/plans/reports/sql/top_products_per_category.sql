SELECT category,
       CAST(row_number() OVER ranking AS INT) AS place,
       product_id,
       name,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM shop_order_items
JOIN shop_products USING (product_id)
GROUP BY category, product_id, name
WINDOW ranking AS (PARTITION BY category ORDER BY sum(quantity) DESC, product_id)
QUALIFY place <= 10
