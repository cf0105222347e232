WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM product_pairs
    WHERE 20 * shared_orders >= baskets_a + baskets_b - shared_orders
      AND product_a IN (SELECT product_id FROM shop_products)
      AND product_b IN (SELECT product_id FROM shop_products)
), reached AS (
    -- Every id spreads to the larger ones that it is linked to. A group's smallest reaches all.
    SELECT product_id, product_id AS origin FROM shop_products
    UNION
    SELECT other, origin FROM reached JOIN links USING (product_id) WHERE other > origin
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id
