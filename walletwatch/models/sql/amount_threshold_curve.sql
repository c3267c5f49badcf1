-- The ROC and precision-recall point of alerting at or above each amount.
WITH counted AS (
    SELECT DISTINCT amount AS threshold,
           count(*) FILTER (is_fraud) OVER (ORDER BY amount DESC) AS tp,
           count(*) FILTER (NOT is_fraud) OVER (ORDER BY amount DESC) AS fp
    FROM wallet_transactions JOIN fraud_labels USING (transaction_id)
    WHERE amount IS NOT NULL
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS recall_score, fp / nullif(max(fp) OVER (), 0) AS false_positive_rate,
       tp / (tp + fp) AS precision_score
FROM counted
