WITH entries AS (
    SELECT DISTINCT * FROM incoming_products
    UNION
    SELECT * FROM later_products WHERE entry_id NOT IN (SELECT entry_id FROM incoming_products)
), corrections AS (
    SELECT product_id, entry_id, received_at, TRY_CAST(price::TEXT AS DECIMAL(10, 2)) AS cents
    FROM entries
    WHERE product_id IN (SELECT product_id FROM shop_products)
      AND coalesce(length(name), 0) <= 100 AND coalesce(length(category), 0) <= 50
      AND cents IS NOT NULL
), moments AS (
    SELECT product_id, NULL::TIMESTAMP AS valid_from, price FROM shop_products
    UNION
    SELECT product_id, received_at,
           arg_max(cents, entry_id) OVER (PARTITION BY product_id ORDER BY received_at)
    FROM corrections
), changes AS (
    SELECT * FROM moments
    QUALIFY price IS DISTINCT FROM
        lag(price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, CAST(row_number() OVER in_time AS INTEGER) AS version, price, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
