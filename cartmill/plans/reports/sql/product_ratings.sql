SELECT product_id, name, avg(rating) AS avg_rating, count(*) AS review_count
FROM shop_reviews
JOIN shop_products USING (product_id)
GROUP BY ALL
ORDER BY avg_rating DESC NULLS FIRST
