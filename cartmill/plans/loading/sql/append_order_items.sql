SELECT entry_id, order_id, product_id, quantity FROM accepted_lines
