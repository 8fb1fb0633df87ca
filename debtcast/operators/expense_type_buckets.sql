-- Bucket of every distinct expense type text, with the number of rows carrying it.
SELECT
    expense_type,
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
    count(*) AS n_rows
FROM expense_lines
GROUP BY expense_type
