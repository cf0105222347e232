SELECT entry_id,
       (SELECT coalesce(max(customer_id), 0) FROM shop_customers)
           + row_number() OVER (ORDER BY entry_id) AS customer_id,
       * EXCLUDE (entry_id)
FROM accepted_customers
