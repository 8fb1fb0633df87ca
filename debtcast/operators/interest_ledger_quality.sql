-- Per portfolio counts of the defects the interest cleaning removes or flags.
WITH counted AS (
    SELECT portfolio_id, record_date, expense_category, expense_group, expense_type, amount, received_at,
        batch_date, memo, count(*) AS copies
    FROM expense_lines GROUP BY ALL
)
SELECT portfolio_id,
    sum(copies) AS rows_total,
    sum(copies) - count(*) AS repeated_rows,
    count(*) FILTER (WHERE record_date IS NULL) AS null_record_date,
    count(*) FILTER (WHERE expense_category <> 'INTEREST EXPENSE ON PUBLIC ISSUES') AS non_public,
    count(*) FILTER (WHERE expense_category = 'INTEREST EXPENSE ON PUBLIC ISSUES' AND record_date IS NOT NULL
        AND NOT coalesce(regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?'), FALSE)) AS bad_amount,
    count(*) FILTER (WHERE record_date IS NOT NULL
        AND epoch(received_at) >= (date_diff('day', DATE '1970-01-01', record_date) + 30) * 86400) AS late_rows
FROM counted GROUP BY portfolio_id
