-- The 13 balance and timing features and the label of every ledger row.
WITH cleaned AS (
    SELECT step, type, isfraud,
           CASE WHEN isfinite(amount) THEN amount END AS amount,
           CASE WHEN isfinite(oldbalanceorg) THEN oldbalanceorg END AS oldbalanceorg,
           CASE WHEN isfinite(newbalanceorig) THEN newbalanceorig END AS newbalanceorig,
           CASE WHEN isfinite(oldbalancedest) THEN oldbalancedest END AS oldbalancedest,
           CASE WHEN isfinite(newbalancedest) THEN newbalancedest END AS newbalancedest
    FROM balance_ledger
)
SELECT amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest,
       newbalanceorig - oldbalanceorg + amount AS balance_error_orig,
       newbalancedest - oldbalancedest - amount AS balance_error_dest,
       ((oldbalanceorg > 0 AND newbalanceorig = 0) IS TRUE)::INT AS orig_account_drained,
       ((amount > (SELECT quantile_cont(amount, 0.95) FROM cleaned)) IS TRUE)::INT AS is_large_transaction,
       ((oldbalancedest = 0) IS TRUE)::INT AS dest_was_empty,
       (step % 24 + 24) % 24 AS hour,
       ((hour NOT BETWEEN 5 AND 21) IS TRUE)::INT AS is_peak_hour,
       CASE WHEN type IS NOT NULL THEN dense_rank() OVER (ORDER BY type NULLS LAST) - 1 END::INT
           AS type_encoded,
       CASE WHEN isfraud IN (0, 1) THEN isfraud END AS label
FROM cleaned
