-- Transfers whose receiver cashes out the same amount within 24 steps.
WITH entries AS (
    SELECT *, row_number() OVER () AS entry
    FROM (SELECT DISTINCT * FROM balance_ledger WHERE step IS NOT NULL AND isfinite(amount) AND amount > 0)
)
SELECT t.step, t.nameorig, t.namedest, t.amount, t.isfraud, count(*) AS cashout_count,
       min(c.step) AS first_cashout_step
FROM entries t
JOIN entries c ON c.nameorig = t.namedest AND c.amount = t.amount AND c.step::BIGINT - t.step BETWEEN 0 AND 24
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT'
GROUP BY t.entry, t.step, t.nameorig, t.namedest, t.amount, t.isfraud
