SELECT entry_id, price, if(stored_price IS NULL, 'overflow', 'rounded') AS problem, stored_price
FROM product_entries
WHERE CAST(stored_price AS DOUBLE) IS DISTINCT FROM price
