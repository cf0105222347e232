SELECT product_a,
       product_b,
       shared_orders,
       shared_orders / baskets_a AS confidence_a,
       shared_orders / baskets_b AS confidence_b,
       shared_orders * (SELECT count(DISTINCT order_id) FROM shop_order_items)
           / (baskets_a * baskets_b) AS lift
FROM product_pairs
