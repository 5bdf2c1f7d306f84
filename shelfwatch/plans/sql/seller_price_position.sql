-- Each seller's lowest price of a phone model on a day against the lowest of all sellers.
WITH titled AS (
  SELECT *, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS name
  FROM market_offers
  WHERE title IS NOT NULL AND NOT (contains(lower(title), 'cabo') OR contains(lower(title), 'película') OR contains(lower(title), 'pelicula') OR contains(lower(title), 'capinha') OR contains(lower(title), 'capa') OR contains(lower(title), 'smartwatch') OR contains(lower(title), 'conector') OR contains(lower(title), 'caneta') OR contains(lower(title), 'tela de celular'))
), phones AS (
  SELECT *, regexp_extract(name, '^(smartphone|celular) ([^,]+), ([0-9]+)gb, ([0-9]+)gb ram', ['kind', 'model', 'storage', 'memory']) AS part
  FROM titled
  WHERE regexp_matches(name, '^(smartphone|celular) [^,]+, [0-9]+gb, [0-9]+gb ram')
), days AS (
  SELECT CAST(unnest(generate_series(CAST(min(collected_at) AS DATE), CAST(max(collected_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM market_offers
), standing AS (
  SELECT part.model AS model, CAST(part.storage AS INTEGER) AS storage_gb, CAST(part.memory AS INTEGER) AS memory_gb,
         condition, day, seller_id, price, stock, collected_at
  FROM phones JOIN days ON collected_at < day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (
    PARTITION BY product_id, day
    ORDER BY collected_at DESC, stock ASC NULLS FIRST, title DESC, price DESC NULLS FIRST, original_price DESC NULLS FIRST,
             seller_id DESC NULLS FIRST, free_shipping DESC NULLS FIRST, condition DESC NULLS FIRST) = 1
), lowest AS (
  SELECT model, storage_gb, memory_gb, condition, day, seller_id, min(price) AS price
  FROM standing
  WHERE collected_at >= day - INTERVAL 6 DAY AND price > 0 AND (stock IS NULL OR stock <> 0) AND seller_id IS NOT NULL
  GROUP BY ALL
)
SELECT model, storage_gb, memory_gb, condition, day, seller_id, price, min(price) OVER match AS best_price,
       CAST(price - min(price) OVER match AS DOUBLE) / CAST(min(price) OVER match AS DOUBLE) AS gap_pct,
       CAST(rank() OVER (PARTITION BY model, storage_gb, memory_gb, condition, day ORDER BY price) AS INTEGER) AS rank,
       count(*) OVER match AS sellers
FROM lowest
WINDOW match AS (PARTITION BY model, storage_gb, memory_gb, condition, day)
QUALIFY sellers >= 2
