-- Per-applicant rollup of credits at other lenders; NaN counts as missing.
WITH b AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU, DAYS_CREDIT,
         CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS AMT_CREDIT_SUM,
         CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT
  FROM bureau WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       CAST(count(SK_ID_BUREAU) AS BIGINT) AS BUREAU_SK_ID_BUREAU_COUNT,
       CAST(min(DAYS_CREDIT) AS BIGINT) AS BUREAU_DAYS_CREDIT_MIN,
       CAST(max(DAYS_CREDIT) AS BIGINT) AS BUREAU_DAYS_CREDIT_MAX,
       avg(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
       coalesce(sum(AMT_CREDIT_SUM), 0.0) AS BUREAU_AMT_CREDIT_SUM_SUM,
       avg(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MEAN,
       coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0) AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
       avg(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MEAN
FROM b GROUP BY SK_ID_CURR
