-- What a load of new references does with each feed record.
WITH records AS (
    SELECT DISTINCT transaction_index, reference_number,
           (reference_number <> '' AND amount IS NOT NULL AND timestamp IS NOT NULL) IS TRUE AS usable
    FROM transactions_raw
), judged AS (
    SELECT r.*, k.stored_id,
           CASE WHEN NOT usable THEN 'rejected'
                WHEN transaction_index < max(transaction_index) FILTER (usable) OVER (PARTITION BY r.reference_number)
                    THEN 'superseded'
                WHEN k.stored_id IS NOT NULL THEN 'known'
                ELSE 'inserted' END AS action
    FROM records r
    LEFT JOIN (SELECT reference_number, min(transaction_id) AS stored_id FROM wallet_transactions GROUP BY 1) k
        USING (reference_number)
), ids AS (
    SELECT transaction_id FROM wallet_transactions UNION ALL SELECT transaction_id FROM fraud_labels
)
SELECT transaction_index, reference_number, action,
       CASE action
           WHEN 'known' THEN stored_id
           WHEN 'inserted' THEN (SELECT coalesce(max(transaction_id), 0) FROM ids)
               + row_number() OVER (PARTITION BY action ORDER BY transaction_index)
       END AS transaction_id
FROM judged
