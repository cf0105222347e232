SELECT product_id,
       revenue,
       row_number() OVER ranking AS place,
       sum(revenue) OVER ranking AS cumulative_revenue,
       cumulative_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT product_id, sum(amount) AS revenue FROM sales GROUP BY product_id)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
