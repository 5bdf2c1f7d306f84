-- Products first seen on each day, accessories counted apart.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY collected_at ASC NULLS LAST, stock DESC NULLS LAST, title ASC NULLS LAST, price ASC NULLS LAST, original_price ASC NULLS LAST, seller_id ASC NULLS LAST, free_shipping ASC NULLS LAST, condition ASC NULLS LAST, record_hash ASC NULLS LAST) AS rn FROM listing_states
)
SELECT CAST(collected_at AS DATE) AS day, count(*) AS new_products,
       count(*) FILTER (WHERE title IS NULL OR contains(lower(title), 'cabo') OR contains(lower(title), 'película') OR contains(lower(title), 'pelicula') OR contains(lower(title), 'capinha') OR contains(lower(title), 'capa') OR contains(lower(title), 'smartwatch') OR contains(lower(title), 'conector') OR contains(lower(title), 'caneta') OR contains(lower(title), 'tela de celular')) AS new_accessories
FROM ranked WHERE rn = 1 GROUP BY 1
