WITH RECURSIVE ends AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other,
           shared_orders
    FROM product_pairs
), links AS (
    SELECT product_id, other,
           shared_orders / sum(shared_orders) OVER (PARTITION BY product_id) AS share,
           (SELECT count(DISTINCT product_id) FROM ends) AS n
    FROM ends
), scores AS (
    SELECT product_id, count(*) AS neighbours, 1 / n AS score, 0 AS step
    FROM links
    GROUP BY product_id, n
    UNION ALL
    SELECT other, count(*), 0.15 / n + 0.85 * sum(score * share), step + 1
    FROM scores
    JOIN links USING (product_id)
    WHERE step < 20
    GROUP BY other, n, step
)
SELECT product_id, neighbours, score FROM scores WHERE step = 20
