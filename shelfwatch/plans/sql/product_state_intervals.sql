-- Every stored state with its validity interval.
SELECT product_id, record_hash, price, stock, seller_id, collected_at AS valid_from,
       lead(collected_at) OVER (PARTITION BY product_id ORDER BY collected_at ASC NULLS LAST, stock DESC NULLS LAST, title ASC NULLS LAST, price ASC NULLS LAST, original_price ASC NULLS LAST, seller_id ASC NULLS LAST, free_shipping ASC NULLS LAST, condition ASC NULLS LAST, record_hash ASC NULLS LAST) AS valid_to,
       lead(collected_at) OVER (PARTITION BY product_id ORDER BY collected_at ASC NULLS LAST, stock DESC NULLS LAST, title ASC NULLS LAST, price ASC NULLS LAST, original_price ASC NULLS LAST, seller_id ASC NULLS LAST, free_shipping ASC NULLS LAST, condition ASC NULLS LAST, record_hash ASC NULLS LAST) IS NULL AS is_current,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY collected_at ASC NULLS LAST, stock DESC NULLS LAST, title ASC NULLS LAST, price ASC NULLS LAST, original_price ASC NULLS LAST, seller_id ASC NULLS LAST, free_shipping ASC NULLS LAST, condition ASC NULLS LAST, record_hash ASC NULLS LAST) AS INTEGER) AS version
FROM listing_states
