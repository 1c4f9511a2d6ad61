-- Per-applicant rollup of monthly card snapshots; NaN counts as missing.
WITH c AS (
  SELECT SK_ID_CURR, SK_DPD,
         CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS AMT_BALANCE,
         CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END AS AMT_DRAWINGS_CURRENT
  FROM card_balances WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       avg(AMT_BALANCE) AS CC_AMT_BALANCE_MEAN,
       max(AMT_BALANCE) AS CC_AMT_BALANCE_MAX,
       coalesce(sum(AMT_DRAWINGS_CURRENT), 0.0) AS CC_AMT_DRAWINGS_CURRENT_SUM,
       max(AMT_DRAWINGS_CURRENT) AS CC_AMT_DRAWINGS_CURRENT_MAX,
       CAST(max(SK_DPD) AS BIGINT) AS CC_SK_DPD_MAX,
       CAST(coalesce(sum(SK_DPD), 0) AS BIGINT) AS CC_SK_DPD_SUM
FROM c GROUP BY SK_ID_CURR
