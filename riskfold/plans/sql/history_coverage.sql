-- Rows per known applicant in each history table, 0 when none.
WITH a AS (SELECT DISTINCT SK_ID_CURR FROM applications),
b AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_applications GROUP BY SK_ID_CURR),
i AS (SELECT SK_ID_CURR, count(*) AS n FROM installments GROUP BY SK_ID_CURR),
c AS (SELECT SK_ID_CURR, count(*) AS n FROM card_balances GROUP BY SK_ID_CURR),
s AS (SELECT SK_ID_CURR, count(*) AS n FROM pos_balances GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_bureau,
       CAST(coalesce(p.n, 0) AS BIGINT) AS n_previous,
       CAST(coalesce(i.n, 0) AS BIGINT) AS n_installments,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_card,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_pos
FROM a
LEFT JOIN b ON a.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN p ON a.SK_ID_CURR = p.SK_ID_CURR
LEFT JOIN i ON a.SK_ID_CURR = i.SK_ID_CURR
LEFT JOIN c ON a.SK_ID_CURR = c.SK_ID_CURR
LEFT JOIN s ON a.SK_ID_CURR = s.SK_ID_CURR
