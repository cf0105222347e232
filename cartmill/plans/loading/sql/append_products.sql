SELECT entry_id,
       (SELECT coalesce(max(product_id), 0) FROM shop_products)
           + row_number() OVER (ORDER BY entry_id) AS product_id,
       * EXCLUDE (entry_id)
FROM accepted_products
