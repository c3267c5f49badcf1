-- IMEIs that are registered to more than one customer.
SELECT d.imei, count(DISTINCT d.device_id) AS device_count, count(DISTINCT d.customer_id) AS customer_count,
       count(DISTINCT d.device_id) FILTER (d.is_flagged) AS flagged_devices,
       count(t.transaction_id) AS total_transactions, count(*) FILTER (f.is_fraud) AS fraud_cases
FROM devices d
LEFT JOIN wallet_transactions t ON t.device_id = d.device_id
LEFT JOIN fraud_labels f ON f.transaction_id = t.transaction_id
WHERE d.imei <> ''
GROUP BY d.imei
HAVING customer_count > 1
