-- Connected groups of wallets on fraud transfers, found by passing the lowest id along the links.
WITH RECURSIVE links AS (
    SELECT sender_account_id AS sender, receiver_account_id AS receiver, amount
    FROM wallet_transactions JOIN fraud_labels USING (transaction_id)
    WHERE is_fraud AND sender_account_id <> receiver_account_id
), neighbours (one, other) AS (
    SELECT DISTINCT unnest([sender, receiver]), unnest([receiver, sender]) FROM links
), members (account_id, ring_id) USING KEY (account_id) AS (
    SELECT DISTINCT one, one FROM neighbours
    UNION ALL
    SELECT n.other, min(m.ring_id)
    FROM members m
    JOIN neighbours n ON n.one = m.account_id
    JOIN recurring.members known ON known.account_id = n.other
    WHERE m.ring_id < known.ring_id
    GROUP BY n.other
)
SELECT m.account_id, m.ring_id, count(*) OVER ring AS ring_accounts,
       (sum(count(l.receiver)) OVER ring)::BIGINT AS ring_transactions,
       coalesce(sum(sum(l.amount)) OVER ring, 0)::DECIMAL(28, 2) AS ring_amount, count(l.receiver) AS fraud_received
FROM members m LEFT JOIN links l ON l.receiver = m.account_id
GROUP BY m.account_id, m.ring_id
WINDOW ring AS (PARTITION BY m.ring_id)
