WITH new_prices AS (
    SELECT product_id, arg_max(price, entry_id) AS new_price
    FROM accepted_corrections
    WHERE price IS NOT NULL
    GROUP BY product_id
)
SELECT month,
       sum(amount) AS revenue_now,
       sum(quantity * CAST(coalesce(new_price, price) AS DECIMAL(38, 2))) AS revenue_restated,
       revenue_restated - revenue_now AS difference,
       count(*) FILTER (new_price <> price) AS lines_affected
FROM sales
LEFT JOIN new_prices USING (product_id)
GROUP BY month
