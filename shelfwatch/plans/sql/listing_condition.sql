-- Each stored listing classified new or used from its title.
SELECT product_id, record_hash, title,
       CASE WHEN contains(lower(title), 'usado') THEN 'used' ELSE 'new' END AS condition
FROM listing_states
