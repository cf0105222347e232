SELECT customer_id,
       sum(amount) FILTER (NOT is_new) AS value_before,
       coalesce(sum(amount) FILTER (is_new), 0) AS value_added,
       sum(amount) AS lifetime_value
FROM (
    SELECT customer_id, amount, false AS is_new FROM sales JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT customer_id, amount, true FROM accepted_lines
)
GROUP BY customer_id
