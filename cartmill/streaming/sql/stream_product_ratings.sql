SELECT product_id, count(*) AS review_count, count(entry_id) AS new_reviews,
       avg(rating) AS avg_rating
FROM (FROM shop_reviews UNION ALL BY NAME FROM accepted_reviews)
JOIN shop_products USING (product_id)
GROUP BY product_id
