WITH sold AS (
    SELECT product_id,
           sum(quantity) AS units_sold,
           sum(amount) AS revenue,
           count(DISTINCT customer_id) AS buyers,
           sum(quantity) FILTER (lower(status) = 'returned') AS units_returned,
           max(order_date) AS last_sold_at
    FROM sales
    GROUP BY product_id
), rated AS (
    SELECT product_id, count(*) AS review_count, avg(rating) AS avg_rating
    FROM shop_reviews
    GROUP BY product_id
)
SELECT product_id,
       category,
       CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold,
       coalesce(revenue, 0) AS revenue,
       coalesce(buyers, 0) AS buyers,
       CAST(coalesce(units_returned, 0) AS BIGINT) AS units_returned,
       last_sold_at,
       coalesce(review_count, 0) AS review_count,
       avg_rating
FROM shop_products
LEFT JOIN sold USING (product_id)
LEFT JOIN rated USING (product_id)
