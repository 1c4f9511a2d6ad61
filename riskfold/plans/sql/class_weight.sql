-- Training negatives over training positives for the digest-ordered split.
WITH k AS (
  SELECT TARGET, md5('42:' || CAST(SK_ID_CURR AS VARCHAR)) AS digest FROM applications
),
r AS (SELECT TARGET, row_number() OVER (ORDER BY digest) AS rn, count(*) OVER () AS n FROM k),
t AS (SELECT TARGET FROM r WHERE rn > (2 * n + 9) // 10)
SELECT CAST(sum(CASE WHEN TARGET = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_neg,
       CAST(sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_pos,
       sum(CASE WHEN TARGET = 0 THEN 1 ELSE 0 END) * 1.0 / sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) AS scale_pos_weight
FROM t
