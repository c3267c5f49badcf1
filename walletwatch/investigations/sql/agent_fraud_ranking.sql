-- All agents by the fraud cases that pass through them.
SELECT agent_id, count(is_fraud) AS total_transactions, count(*) FILTER (is_fraud) AS fraud_cases,
       count(DISTINCT sender_account_id) FILTER (is_fraud) AS victim_count, 100 * avg(is_fraud::INT) AS fraud_rate,
       rank() OVER (ORDER BY count(*) FILTER (is_fraud) DESC) AS fraud_rank
FROM agents
LEFT JOIN (SELECT * FROM wallet_transactions JOIN fraud_labels USING (transaction_id)) USING (agent_id)
GROUP BY agent_id
