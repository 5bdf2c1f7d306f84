-- Values breaking the declared uniqueness checks.
WITH staged AS (
  SELECT product_id, title, brand, price, original_price, seller_id, seller_name, condition,
         free_shipping, stock, collected_at,
         CAST(price - original_price AS DECIMAL(19,4)) AS discount_value,
         CAST(CAST(coalesce(discount_pct, 0) AS DECIMAL(22,8)) / 100 AS DECIMAL(22,8)) AS discount_pct,
         seller_state
  FROM listing_states
  WHERE title IS NOT NULL AND NOT (contains(lower(title), 'cabo') OR contains(lower(title), 'película') OR contains(lower(title), 'pelicula') OR contains(lower(title), 'capinha') OR contains(lower(title), 'capa') OR contains(lower(title), 'smartwatch') OR contains(lower(title), 'conector') OR contains(lower(title), 'caneta') OR contains(lower(title), 'tela de celular'))
),
dim AS (SELECT DISTINCT seller_id, seller_name FROM staged)
SELECT 'stg_smartphones' AS model, 'product_id' AS "column", product_id AS value, count(*) AS occurrences
FROM staged WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_sellers', 'seller_id', seller_id, count(*) FROM dim WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
