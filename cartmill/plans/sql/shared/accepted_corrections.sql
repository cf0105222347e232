SELECT entry_id, product_id, name, category, stored_price AS price
FROM product_entries
WHERE product_id IN (SELECT product_id FROM shop_products)
  AND (price IS NULL OR stored_price IS NOT NULL)
  AND coalesce(length(name), 0) <= 100 AND coalesce(length(category), 0) <= 50
