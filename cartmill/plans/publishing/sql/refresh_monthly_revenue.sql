SELECT month,
       coalesce(sum(amount) FILTER (NOT is_new), 0) AS revenue_before,
       coalesce(sum(amount) FILTER (is_new), 0) AS revenue_added,
       sum(amount) AS total_revenue
FROM (
    SELECT month, amount, false AS is_new FROM sales
    UNION ALL
    SELECT date_trunc('month', order_date), amount, true FROM accepted_lines
)
GROUP BY month
