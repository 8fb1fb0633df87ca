-- Monthly interest in the three marketable buckets; months with only OTHER are absent.
WITH clean AS (
WITH lines AS (
    SELECT DISTINCT * FROM expense_lines
    WHERE expense_category = 'INTEREST EXPENSE ON PUBLIC ISSUES' AND record_date IS NOT NULL
)
SELECT
    portfolio_id,
    CAST(record_date AS DATE) AS record_date,
    CAST(year(record_date) AS INTEGER) AS calendar_year,
    CAST(year(record_date) + CASE WHEN month(record_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
    CAST(month(record_date) AS INTEGER) AS month,
    CASE
        WHEN lower(coalesce(expense_type, '')) LIKE '%inflation%' OR lower(coalesce(expense_type, '')) LIKE '%tips%' THEN 'TIPS'
        WHEN lower(coalesce(expense_type, '')) LIKE '%domestic series%' OR lower(coalesce(expense_type, '')) LIKE '%foreign series%'
          OR lower(coalesce(expense_type, '')) LIKE '%state & local%' OR lower(coalesce(expense_type, '')) LIKE '%state and local%'
          OR lower(coalesce(expense_type, '')) LIKE '%matured debt%' OR lower(coalesce(expense_type, '')) LIKE '%demand deposits%'
          OR lower(coalesce(expense_type, '')) LIKE '%c/i%' OR lower(coalesce(expense_type, '')) LIKE '%rea series%' THEN 'OTHER'
        WHEN lower(coalesce(expense_type, '')) LIKE '%bill%' THEN 'SHORT'
        WHEN lower(coalesce(expense_type, '')) LIKE '%note%' OR lower(coalesce(expense_type, '')) LIKE '%bond%'
          OR lower(coalesce(expense_type, '')) LIKE '%floating rate%' OR lower(coalesce(expense_type, '')) LIKE '%frn%' THEN 'NB'
        ELSE 'OTHER'
    END AS category,
    CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DOUBLE) / 1e6 END AS interest,
    expense_type,
    received_at
FROM lines
), monthly AS (
    SELECT portfolio_id, CAST(date_trunc('month', record_date) AS DATE) AS date, category,
           coalesce(sum(interest), 0.0) AS interest
    FROM clean GROUP BY ALL
)
SELECT portfolio_id, date,
       coalesce(sum(interest) FILTER (WHERE category = 'SHORT'), 0.0) AS interest_short,
       coalesce(sum(interest) FILTER (WHERE category = 'NB'), 0.0) AS interest_nb,
       coalesce(sum(interest) FILTER (WHERE category = 'TIPS'), 0.0) AS interest_tips,
       coalesce(sum(interest) FILTER (WHERE category = 'SHORT'), 0.0)
         + coalesce(sum(interest) FILTER (WHERE category = 'NB'), 0.0)
         + coalesce(sum(interest) FILTER (WHERE category = 'TIPS'), 0.0) AS interest_total
FROM monthly WHERE category IN ('SHORT', 'NB', 'TIPS') GROUP BY ALL
