SELECT entry_id, name, category, stored_price AS price,
       coalesce(created_at, received_at) AS created_at
FROM product_entries
WHERE product_id IS NULL AND stored_price IS NOT NULL
  AND length(name) <= 100 AND coalesce(length(category), 0) <= 50
