-- Every applications row with its applicant's instalment rollup.
WITH d AS (
  SELECT *,
         DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS diff,
         CASE WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT END AS q
  FROM installments
),
clean AS (
  SELECT SK_ID_PREV, SK_ID_CURR,
         CASE WHEN isfinite(AMT_PAYMENT) THEN AMT_PAYMENT END AS AMT_PAYMENT,
         CASE WHEN diff IS NULL OR isnan(diff) THEN 0.0
              WHEN diff = CAST('inf' AS DOUBLE) THEN NULL
              WHEN diff > 0 THEN diff
              ELSE 0.0 END AS DAYS_PAST_DUE,
         CASE WHEN isfinite(q) THEN q END AS PAYMENT_FRACTION
  FROM d
),
roll AS (
SELECT SK_ID_CURR,
       CAST(count(SK_ID_PREV) AS BIGINT) AS INSTAL_SK_ID_PREV_COUNT,
       max(DAYS_PAST_DUE) AS INSTAL_DAYS_PAST_DUE_MAX,
       avg(DAYS_PAST_DUE) AS INSTAL_DAYS_PAST_DUE_MEAN,
       coalesce(sum(DAYS_PAST_DUE), 0.0) AS INSTAL_DAYS_PAST_DUE_SUM,
       avg(PAYMENT_FRACTION) AS INSTAL_PAYMENT_FRACTION_MEAN,
       min(PAYMENT_FRACTION) AS INSTAL_PAYMENT_FRACTION_MIN,
       avg(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MEAN,
       coalesce(sum(AMT_PAYMENT), 0.0) AS INSTAL_AMT_PAYMENT_SUM
FROM clean WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR, roll.INSTAL_SK_ID_PREV_COUNT, roll.INSTAL_DAYS_PAST_DUE_MAX, roll.INSTAL_DAYS_PAST_DUE_MEAN,
       roll.INSTAL_DAYS_PAST_DUE_SUM, roll.INSTAL_PAYMENT_FRACTION_MEAN, roll.INSTAL_PAYMENT_FRACTION_MIN,
       roll.INSTAL_AMT_PAYMENT_MEAN, roll.INSTAL_AMT_PAYMENT_SUM
FROM applications a LEFT JOIN roll ON a.SK_ID_CURR = roll.SK_ID_CURR
