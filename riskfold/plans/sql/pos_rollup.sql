-- Per-applicant rollup of point-of-sale snapshots; NaN counts as missing.
WITH p AS (
  SELECT SK_ID_CURR, SK_DPD,
         CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END AS CNT_INSTALMENT_FUTURE
  FROM pos_balances WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       CAST(max(SK_DPD) AS BIGINT) AS POS_SK_DPD_MAX,
       avg(SK_DPD) AS POS_SK_DPD_MEAN,
       avg(CNT_INSTALMENT_FUTURE) AS POS_CNT_INSTALMENT_FUTURE_MEAN,
       max(CNT_INSTALMENT_FUTURE) AS POS_CNT_INSTALMENT_FUTURE_MAX
FROM p GROUP BY SK_ID_CURR
