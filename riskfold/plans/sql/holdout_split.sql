-- First ceil(0.2 n) rows in md5('42:' || id) order are test rows.
WITH k AS (
  SELECT SK_ID_CURR, TARGET, md5('42:' || CAST(SK_ID_CURR AS VARCHAR)) AS digest FROM applications
),
r AS (
  SELECT SK_ID_CURR, TARGET, row_number() OVER (ORDER BY digest) AS rn, count(*) OVER () AS n FROM k
)
SELECT SK_ID_CURR, TARGET, rn <= (2 * n + 9) // 10 AS is_test FROM r
