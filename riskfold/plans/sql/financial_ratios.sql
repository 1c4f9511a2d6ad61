-- Affordability ratios; NULL for a missing or NaN side or a zero divisor.
WITH a AS (
  SELECT SK_ID_CURR,
         CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END AS DAYS_EMPLOYED,
         CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
         CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
         CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
         CAST(1 + CNT_CHILDREN AS DOUBLE) AS HEADS
  FROM applications
)
SELECT SK_ID_CURR, DAYS_EMPLOYED,
       CASE WHEN AMT_INCOME_TOTAL <> 0 AND isfinite(AMT_CREDIT / AMT_INCOME_TOTAL) THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS CREDIT_TO_INCOME_RATIO,
       CASE WHEN AMT_INCOME_TOTAL <> 0 AND isfinite(AMT_ANNUITY / AMT_INCOME_TOTAL) THEN AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_TO_INCOME_RATIO,
       CASE WHEN AMT_ANNUITY <> 0 AND isfinite(AMT_CREDIT / AMT_ANNUITY) THEN AMT_CREDIT / AMT_ANNUITY END AS CREDIT_TO_ANNUITY_RATIO,
       CASE WHEN DAYS_BIRTH <> 0 AND isfinite(CAST(DAYS_EMPLOYED AS DOUBLE) / DAYS_BIRTH) THEN CAST(DAYS_EMPLOYED AS DOUBLE) / DAYS_BIRTH END AS DAYS_EMPLOYED_PERCENT,
       CASE WHEN HEADS <> 0 AND isfinite(AMT_INCOME_TOTAL / HEADS) THEN AMT_INCOME_TOTAL / HEADS END AS INCOME_PER_CHILD,
       CASE WHEN HEADS <> 0 AND isfinite(AMT_CREDIT / HEADS) THEN AMT_CREDIT / HEADS END AS CREDIT_PER_CHILD
FROM a
