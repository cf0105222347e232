-- Products that share at least three baskets, with the number of baskets that hold each.
WITH lines AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM shop_order_items
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) AS shared_orders
FROM lines a
JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
HAVING count(*) >= 3
