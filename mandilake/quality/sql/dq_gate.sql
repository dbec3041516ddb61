-- Entities made from the feed's own ids cannot repeat or lack a parent, so R2 and R3 are 0.
-- uses: screened_feed
WITH counts AS (
    SELECT rule, (SELECT count(*) FROM screened_feed WHERE list_contains(rules, rule)) AS violations
    FROM (SELECT unnest(['R1', 'R2', 'R3', 'R4', 'R5', 'R6', 'R7', 'R9']) AS rule)
    UNION ALL
    SELECT 'R8', (abs(coalesce(sum(final_price), 0) - 9938876985) > 1000)::BIGINT FROM screened_feed
)
SELECT rule, violations, violations = 0 AS passed, max(violations) OVER () > 0 AS gold_blocked FROM counts
