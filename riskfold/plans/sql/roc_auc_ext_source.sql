-- Exact ROC AUC of -EXT_SOURCE_2 against TARGET, ties counting half.
WITH e AS (
  SELECT -EXT_SOURCE_2 AS s, TARGET AS y FROM applications
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
),
g AS (
  SELECT s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS neg
  FROM e GROUP BY s
),
c AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos,
       CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * 1.0 * sum(neg)) END AS auc
FROM c
