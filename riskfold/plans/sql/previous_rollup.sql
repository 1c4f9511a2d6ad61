-- Per-applicant rollup of earlier applications; NaN counts as missing.
WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
         CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS AMT_APPLICATION,
         CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END AS CNT_PAYMENT
  FROM previous_applications WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       CAST(count(SK_ID_PREV) AS BIGINT) AS PREV_SK_ID_PREV_COUNT,
       avg(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MEAN,
       max(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MAX,
       avg(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MEAN,
       coalesce(sum(CNT_PAYMENT), 0.0) AS PREV_CNT_PAYMENT_SUM
FROM p GROUP BY SK_ID_CURR
