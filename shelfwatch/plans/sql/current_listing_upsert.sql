-- Each product's current state and number of states.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY collected_at DESC NULLS FIRST, stock ASC NULLS FIRST, title DESC NULLS FIRST, price DESC NULLS FIRST, original_price DESC NULLS FIRST, seller_id DESC NULLS FIRST, free_shipping DESC NULLS FIRST, condition DESC NULLS FIRST, record_hash DESC NULLS FIRST) AS rn,
            count(*) OVER (PARTITION BY product_id) AS states
  FROM listing_states
)
SELECT product_id, record_hash, title, price, original_price, stock, seller_id, seller_name, free_shipping,
       condition, collected_at, states
FROM ranked WHERE rn = 1
