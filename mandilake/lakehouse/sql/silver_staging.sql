-- uses: typed_feed
SELECT * EXCLUDE (landed_on, arrived) FROM typed_feed
