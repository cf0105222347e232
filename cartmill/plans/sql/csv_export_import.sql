SELECT review_id, customer_id, product_id, rating, comment, review_date FROM shop_reviews
