-- Each seller's names with first and last sighting.
WITH named AS (
  SELECT seller_id, seller_name, min(collected_at) AS first_seen, max(collected_at) AS last_seen, count(*) AS "rows"
  FROM listing_states WHERE seller_id IS NOT NULL GROUP BY seller_id, seller_name
)
SELECT *, count(*) OVER (PARTITION BY seller_id) AS names FROM named
