-- uses: typed_feed
WITH shares AS (
    SELECT column_name, value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM (UNPIVOT typed_feed ON category, location, device, payment_method, delivery_status
          INTO NAME column_name VALUE value)
    GROUP BY column_name, value
)
SELECT *, count(*) OVER whole AS distinct_values, min(share) OVER whole AS min_share, max(share) OVER whole AS max_share
FROM shares
WINDOW whole AS (PARTITION BY column_name)
