-- Bookkeeping gaps, drained senders and empty receivers per type and label.
WITH checked AS (
    SELECT *, (isfinite(amount) AND isfinite(oldbalanceorg) AND isfinite(newbalanceorig)
               AND isfinite(oldbalancedest) AND isfinite(newbalancedest)) IS TRUE AS whole
    FROM balance_ledger
)
SELECT type, isfraud, count(*) AS row_count, count(*) FILTER (NOT whole) AS incomplete_rows,
       count(*) FILTER (whole AND abs(newbalanceorig - oldbalanceorg + amount) > 0.005) AS orig_mismatches,
       count(*) FILTER (whole AND abs(newbalancedest - oldbalancedest - amount) > 0.005) AS dest_mismatches,
       count(*) FILTER (whole AND oldbalanceorg > 0 AND newbalanceorig = 0) AS drained_rows,
       count(*) FILTER (whole AND oldbalancedest = 0) AS empty_dest_rows
FROM checked
GROUP BY type, isfraud
