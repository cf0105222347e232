SELECT DISTINCT entry_id, customer_id, product_id, rating, comment,
       coalesce(review_date, received_at) AS review_date
FROM incoming_reviews
WHERE customer_id IN (SELECT customer_id FROM shop_customers)
  AND product_id IN (SELECT product_id FROM shop_products)
  AND (rating IS NULL OR rating BETWEEN 1 AND 5)
