-- The classification report of the rules "drained" and "source_flag".
WITH verdicts AS (
    SELECT isfraud = 1 AS truth, unnest(['drained', 'source_flag']) AS rule_name,
           unnest([isfinite(oldbalanceorg) AND oldbalanceorg > 0 AND newbalanceorig = 0, isflaggedfraud = 1]) IS TRUE
               AS predicted
    FROM balance_ledger
    WHERE isfraud IN (0, 1)
), classes (rule_name, report_line, class) AS (
    VALUES ('drained', 'Legitimate', false), ('drained', 'Fraud', true),
           ('source_flag', 'Legitimate', false), ('source_flag', 'Fraud', true)
), scored AS (
    SELECT rule_name, report_line, count(*) FILTER (truth = class AND predicted = class) AS hits,
           count(*) FILTER (truth = class) AS support,
           coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM classes LEFT JOIN verdicts USING (rule_name)
    GROUP BY rule_name, report_line
), weighted AS (
    SELECT *, coalesce(support / nullif(sum(support) OVER (PARTITION BY rule_name), 0), 0) AS weight FROM scored
)
SELECT rule_name, report_line, p AS precision_score, r AS recall_score, f1 AS f1_score, support FROM scored
UNION ALL
SELECT rule_name, 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0), sum(support)::BIGINT
FROM scored GROUP BY rule_name
UNION ALL
SELECT rule_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM scored GROUP BY rule_name
UNION ALL
SELECT rule_name, 'weighted avg', sum(p * weight), sum(r * weight), sum(f1 * weight), sum(support)::BIGINT
FROM weighted GROUP BY rule_name
