-- Per portfolio counts of the rows each securities cleaning rule removes.
WITH flagged AS (
    SELECT *,
        lower(security_type) = 'marketable' AS marketable,
        coalesce(lower(security_class) LIKE '%total%', FALSE) OR coalesce(lower(security_id) LIKE '%total%', FALSE) AS is_total,
        regexp_full_match(outstanding, '-?[0-9]+(\.[0-9]+)?') AS numeric,
        security_id IS NULL OR lower(security_id) IN ('', 'none', 'nan', 'null') AS null_like
    FROM securities_outstanding
), filtered AS (
    SELECT *, CAST(outstanding AS DOUBLE) AS amount FROM flagged
    WHERE marketable AND NOT is_total AND numeric
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY portfolio_id, record_date, security_id
        ORDER BY issue_date DESC NULLS FIRST, maturity_date DESC NULLS FIRST, amount DESC, security_class DESC NULLS LAST
    ) AS rn
    FROM filtered WHERE NOT null_like
), per_portfolio AS (
    SELECT portfolio_id,
        count(*) AS rows_total,
        count(*) FILTER (WHERE NOT marketable) AS non_marketable,
        count(*) FILTER (WHERE marketable AND is_total) AS total_lines,
        count(*) FILTER (WHERE marketable AND NOT is_total AND NOT numeric) AS bad_outstanding,
        count(*) FILTER (WHERE marketable AND NOT is_total AND numeric AND null_like) AS null_like_id
    FROM flagged GROUP BY portfolio_id
), dedup AS (
    SELECT portfolio_id, count(*) FILTER (WHERE rn > 1) AS dedup_dropped, count(*) FILTER (WHERE rn = 1) AS kept
    FROM ranked GROUP BY portfolio_id
)
SELECT p.portfolio_id, p.rows_total, p.non_marketable, p.total_lines, p.bad_outstanding, p.null_like_id,
    coalesce(d.dedup_dropped, 0) AS dedup_dropped, coalesce(d.kept, 0) AS kept
FROM per_portfolio p LEFT JOIN dedup d USING (portfolio_id)
