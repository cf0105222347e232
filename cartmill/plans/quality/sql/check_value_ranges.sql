SELECT 'incoming_order_items' AS table_name, entry_id, 'quantity' AS column_name,
       quantity AS bad_value
FROM incoming_order_items
WHERE quantity <= 0
UNION
SELECT 'incoming_reviews', entry_id, 'rating', rating
FROM incoming_reviews
WHERE rating NOT BETWEEN 1 AND 5
