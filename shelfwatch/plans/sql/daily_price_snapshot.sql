-- End-of-day price and stock per product, carried forward.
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
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, CAST(collected_at AS DATE) ORDER BY collected_at DESC NULLS FIRST, stock ASC NULLS FIRST, title DESC NULLS FIRST, price DESC NULLS FIRST, original_price DESC NULLS FIRST, seller_id DESC NULLS FIRST, free_shipping DESC NULLS FIRST, condition DESC NULLS FIRST) AS rn
  FROM facts
),
daily AS (SELECT product_id, CAST(collected_at AS DATE) AS day, price, stock, seller_id, collected_at AS as_of FROM ordered WHERE rn = 1),
firsts AS (SELECT product_id, min(day) AS first_day FROM daily GROUP BY product_id),
grid AS (
  SELECT product_id, CAST(unnest(generate_series(first_day, (SELECT max(day) FROM daily), INTERVAL 1 DAY)) AS DATE) AS day
  FROM firsts
)
SELECT g.product_id, g.day, d.price, d.stock, d.seller_id, d.as_of
FROM grid g ASOF LEFT JOIN daily d ON g.product_id = d.product_id AND g.day >= d.day
