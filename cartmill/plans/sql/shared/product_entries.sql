-- Entries of the product feed. stored_price is the price in cents, or null if it does not fit.
SELECT DISTINCT *,
       TRY_CAST(round(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DECIMAL(10, 2))
           AS stored_price
FROM incoming_products
