-- Daily mean price and rows per brand.
WITH staged AS (
  SELECT product_id, title, brand, price, original_price, seller_id, seller_name, condition,
         free_shipping, stock, collected_at,
         CAST(price - original_price AS DECIMAL(19,4)) AS discount_value,
         CAST(CAST(coalesce(discount_pct, 0) AS DECIMAL(22,8)) / 100 AS DECIMAL(22,8)) AS discount_pct,
         seller_state
  FROM listing_states
  WHERE title IS NOT NULL AND NOT (contains(lower(title), 'cabo') OR contains(lower(title), 'película') OR contains(lower(title), 'pelicula') OR contains(lower(title), 'capinha') OR contains(lower(title), 'capa') OR contains(lower(title), 'smartwatch') OR contains(lower(title), 'conector') OR contains(lower(title), 'caneta') OR contains(lower(title), 'tela de celular'))
),
facts_wide AS (
  SELECT *, CAST(CASE WHEN prev_stock IS NULL THEN 0 WHEN stock > prev_stock THEN 0
                      ELSE prev_stock - stock END AS INTEGER) AS sales_estimated
  FROM (SELECT *, lag(stock) OVER (PARTITION BY product_id ORDER BY collected_at ASC NULLS LAST, stock DESC NULLS LAST, title ASC NULLS LAST, price ASC NULLS LAST, original_price ASC NULLS LAST, seller_id ASC NULLS LAST, free_shipping ASC NULLS LAST, condition ASC NULLS LAST) AS prev_stock FROM staged)
),
facts AS (
  SELECT product_id, title, brand, seller_id, collected_at, price, original_price, discount_pct, stock,
         free_shipping, condition, prev_stock, sales_estimated
  FROM facts_wide
)
SELECT brand, CAST(collected_at AS DATE) AS day, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price, count(*) AS "rows",
       count(DISTINCT product_id) AS products
FROM facts GROUP BY 1, 2
