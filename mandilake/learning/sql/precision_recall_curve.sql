-- ROC-AUC is stated by the rank-sum formula.
-- uses: ordered_lines
WITH scored AS (
    SELECT discount_pct AS score, (delivery_status = 'RETURNED')::INT AS label,
           rank() OVER (ORDER BY discount_pct) + (count(*) OVER (PARTITION BY discount_pct) - 1) / 2 AS mid_rank
    FROM ordered_lines WHERE delivery_status IN ('DELIVERED', 'DELAYED', 'RETURNED')
), points AS (
    SELECT DISTINCT score AS threshold, (sum(label) OVER (ORDER BY score DESC))::BIGINT AS tp,
           (sum(1 - label) OVER (ORDER BY score DESC))::BIGINT AS fp,
           tp / (tp + fp) AS "precision", tp / nullif(sum(label) OVER (), 0) AS recall
    FROM scored
)
SELECT * EXCLUDE (gain), sum("precision" * gain) OVER () AS average_precision,
       (SELECT (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
        FROM scored) AS roc_auc
FROM (SELECT *, recall - lag(recall, 1, 0) OVER (ORDER BY threshold DESC) AS gain FROM points)
