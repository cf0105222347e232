WITH merged AS (
    SELECT product_id,
           coalesce(arg_max(fix.name, entry_id), any_value(stored.name)) AS name,
           coalesce(arg_max(fix.category, entry_id), any_value(stored.category)) AS category,
           coalesce(arg_max(fix.price, entry_id), any_value(stored.price)) AS price
    FROM shop_products stored
    LEFT JOIN accepted_corrections fix USING (product_id)
    GROUP BY product_id
)
SELECT merged.*,
       created_at,
       merged.name <> stored.name OR merged.price <> stored.price
           OR merged.category IS DISTINCT FROM stored.category AS changed
FROM merged
JOIN shop_products stored USING (product_id)
