WITH checked AS (
    SELECT product_id, rating, coalesce(review_date >= (
        SELECT min(order_date)
        FROM sales
        WHERE sales.customer_id = review.customer_id AND sales.product_id = review.product_id
    ), false) AS verified
    FROM shop_reviews review
    WHERE product_id IN (SELECT product_id FROM shop_products)
)
SELECT product_id,
       count(*) FILTER (verified) AS verified_count,
       count(*) FILTER (NOT verified) AS other_count,
       avg(rating) FILTER (verified) AS verified_avg,
       avg(rating) FILTER (NOT verified) AS other_avg
FROM checked
GROUP BY product_id
