-- Bucket of every distinct security class text, with the number of rows carrying it.
SELECT security_class, CASE
        WHEN lower(security_class) LIKE '%bill%' THEN 'SHORT'
        WHEN lower(security_class) LIKE '%inflation%' OR lower(security_class) LIKE '%tips%' THEN 'TIPS'
        WHEN lower(security_class) LIKE '%note%' OR lower(security_class) LIKE '%bond%'
          OR lower(security_class) LIKE '%floating rate%' OR lower(security_class) LIKE '%frn%' THEN 'NB'
        ELSE 'OTHER'
    END AS bucket, count(*) AS n_rows
FROM securities_outstanding
GROUP BY security_class
