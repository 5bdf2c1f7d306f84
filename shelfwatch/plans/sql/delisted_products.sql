-- Products unseen for a week before the latest collection.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY collected_at DESC NULLS FIRST, stock ASC NULLS FIRST, title DESC NULLS FIRST, price DESC NULLS FIRST, original_price DESC NULLS FIRST, seller_id DESC NULLS FIRST, free_shipping DESC NULLS FIRST, condition DESC NULLS FIRST, record_hash DESC NULLS FIRST) AS rn,
            max(collected_at) OVER (PARTITION BY product_id) AS last_seen
  FROM listing_states
),
t AS (SELECT max(collected_at) AS t FROM listing_states)
SELECT product_id, last_seen,
       CAST(floor((epoch_us(t.t) - epoch_us(last_seen)) / 86400000000.0) AS INTEGER) AS days_absent,
       price AS last_price, stock AS last_stock
FROM ranked, t
WHERE rn = 1 AND last_seen < t.t - INTERVAL 168 HOUR
