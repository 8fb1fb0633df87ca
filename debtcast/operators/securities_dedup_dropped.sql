-- Snapshot rows the per-security deduplication discards, beside the row it keeps.
WITH filtered AS (
    SELECT *, CAST(outstanding AS DOUBLE) AS amount
    FROM securities_outstanding
    WHERE lower(security_type) = 'marketable'
      AND coalesce(lower(security_class) NOT LIKE '%total%', TRUE)
      AND coalesce(lower(security_id) NOT LIKE '%total%', TRUE)
      AND regexp_full_match(outstanding, '-?[0-9]+(\.[0-9]+)?')
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY portfolio_id, record_date, security_id
        ORDER BY issue_date DESC NULLS FIRST, maturity_date DESC NULLS FIRST, amount DESC, security_class DESC NULLS LAST
    ) AS rn
    FROM filtered
    WHERE security_id IS NOT NULL AND lower(security_id) NOT IN ('', 'none', 'nan', 'null')
)
SELECT d.portfolio_id, d.record_date, d.security_id, d.issue_date, d.maturity_date, d.amount AS outstanding,
    d.received_at, k.issue_date AS kept_issue_date, k.amount AS kept_outstanding
FROM ranked d
JOIN ranked k ON k.portfolio_id = d.portfolio_id AND k.record_date = d.record_date
    AND k.security_id = d.security_id AND k.rn = 1
WHERE d.rn > 1
