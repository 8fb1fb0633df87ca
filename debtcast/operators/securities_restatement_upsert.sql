-- Current securities table: per portfolio, snapshot and security the latest delivered row.
SELECT portfolio_id, record_date, security_type, security_class, security_id, issue_date, maturity_date,
    outstanding, received_at
FROM securities_outstanding
WHERE security_id IS NOT NULL AND lower(security_id) NOT IN ('', 'none', 'nan', 'null')
QUALIFY row_number() OVER (
    PARTITION BY portfolio_id, record_date, security_id
    ORDER BY received_at DESC, outstanding DESC, issue_date DESC NULLS LAST,
        maturity_date DESC NULLS LAST, security_class DESC NULLS LAST, security_type DESC NULLS LAST
) = 1
