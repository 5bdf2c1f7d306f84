-- Typed states stored under more than one digest.
SELECT product_id, price, stock, seller_id, title, count(*) AS digests, min(collected_at) AS first_seen,
       max(collected_at) AS last_seen
FROM listing_states
GROUP BY product_id, title, price, original_price, stock, seller_id, condition, free_shipping
HAVING count(DISTINCT record_hash) > 1
