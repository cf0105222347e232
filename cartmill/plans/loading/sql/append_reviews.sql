SELECT entry_id,
       (SELECT coalesce(max(review_id), 0) FROM shop_reviews)
           + row_number() OVER (ORDER BY entry_id) AS review_id,
       * EXCLUDE (entry_id)
FROM accepted_reviews
