-- Revision of each snapshot's bucket stocks through rows loaded 30 days or more after the snapshot date.
WITH filtered AS (
    SELECT *, CAST(outstanding AS DOUBLE) AS amount,
        epoch(received_at) >= (date_diff('day', DATE '1970-01-01', record_date) + 30) * 86400 AS late,
        CASE
            WHEN lower(security_class) LIKE '%bill%' THEN 'SHORT'
            WHEN lower(security_class) LIKE '%inflation%' OR lower(security_class) LIKE '%tips%' THEN 'TIPS'
            WHEN lower(security_class) LIKE '%note%' OR lower(security_class) LIKE '%bond%'
              OR lower(security_class) LIKE '%floating rate%' OR lower(security_class) LIKE '%frn%' THEN 'NB'
            ELSE 'OTHER'
        END AS bucket
    FROM securities_outstanding
    WHERE lower(security_type) = 'marketable'
      AND coalesce(lower(security_class) NOT LIKE '%total%', TRUE)
      AND coalesce(lower(security_id) NOT LIKE '%total%', TRUE)
      AND regexp_full_match(outstanding, '-?[0-9]+(\.[0-9]+)?')
      AND security_id IS NOT NULL AND lower(security_id) NOT IN ('', 'none', 'nan', 'null')
), kept_final AS (
    SELECT * FROM filtered
    QUALIFY row_number() OVER (
        PARTITION BY portfolio_id, record_date, security_id
        ORDER BY issue_date DESC NULLS FIRST, maturity_date DESC NULLS FIRST, amount DESC, security_class DESC NULLS LAST
    ) = 1
), kept_on_time AS (
    SELECT * FROM filtered WHERE NOT late
    QUALIFY row_number() OVER (
        PARTITION BY portfolio_id, record_date, security_id
        ORDER BY issue_date DESC NULLS FIRST, maturity_date DESC NULLS FIRST, amount DESC, security_class DESC NULLS LAST
    ) = 1
), final AS (
    SELECT portfolio_id, record_date,
        coalesce(sum(amount) FILTER (WHERE bucket = 'SHORT'), 0.0) AS f_short,
        coalesce(sum(amount) FILTER (WHERE bucket = 'NB'), 0.0) AS f_nb,
        coalesce(sum(amount) FILTER (WHERE bucket = 'TIPS'), 0.0) AS f_tips
    FROM kept_final WHERE bucket <> 'OTHER' GROUP BY ALL
), on_time AS (
    SELECT portfolio_id, record_date,
        coalesce(sum(amount) FILTER (WHERE bucket = 'SHORT'), 0.0) AS o_short,
        coalesce(sum(amount) FILTER (WHERE bucket = 'NB'), 0.0) AS o_nb,
        coalesce(sum(amount) FILTER (WHERE bucket = 'TIPS'), 0.0) AS o_tips
    FROM kept_on_time WHERE bucket <> 'OTHER' GROUP BY ALL
), late_rows AS (
    SELECT portfolio_id, record_date, count(*) AS late_rows FROM filtered WHERE late GROUP BY ALL
), joined AS (
    SELECT portfolio_id, record_date,
        coalesce(f_short, 0.0) AS f_short, coalesce(f_nb, 0.0) AS f_nb, coalesce(f_tips, 0.0) AS f_tips,
        coalesce(o_short, 0.0) AS o_short, coalesce(o_nb, 0.0) AS o_nb, coalesce(o_tips, 0.0) AS o_tips
    FROM final FULL JOIN on_time USING (portfolio_id, record_date)
)
SELECT j.portfolio_id, j.record_date,
    j.o_short + j.o_nb + j.o_tips AS stock_total_on_time,
    j.f_short + j.f_nb + j.f_tips AS stock_total_final,
    j.f_short - j.o_short AS revision_short,
    j.f_nb - j.o_nb AS revision_nb,
    j.f_tips - j.o_tips AS revision_tips,
    (j.f_short + j.f_nb + j.f_tips) - (j.o_short + j.o_nb + j.o_tips) AS revision_total,
    coalesce(l.late_rows, 0) AS late_rows
FROM joined j LEFT JOIN late_rows l USING (portfolio_id, record_date)
