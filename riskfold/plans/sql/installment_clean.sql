-- Installment rows with lateness and paid fraction; NaN and infinities cleared.
WITH d AS (
  SELECT *,
         DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS diff,
         CASE WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT END AS q
  FROM installments
)
SELECT SK_ID_PREV, SK_ID_CURR,
       CASE WHEN isfinite(NUM_INSTALMENT_VERSION) THEN NUM_INSTALMENT_VERSION END AS NUM_INSTALMENT_VERSION,
       NUM_INSTALMENT_NUMBER,
       CASE WHEN isfinite(DAYS_INSTALMENT) THEN DAYS_INSTALMENT END AS DAYS_INSTALMENT,
       CASE WHEN isfinite(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT,
       CASE WHEN isfinite(AMT_INSTALMENT) THEN AMT_INSTALMENT END AS AMT_INSTALMENT,
       CASE WHEN isfinite(AMT_PAYMENT) THEN AMT_PAYMENT END AS AMT_PAYMENT,
       CASE WHEN diff IS NULL OR isnan(diff) THEN 0.0
            WHEN diff = CAST('inf' AS DOUBLE) THEN NULL
            WHEN diff > 0 THEN diff
            ELSE 0.0 END AS DAYS_PAST_DUE,
       CASE WHEN isfinite(q) THEN q END AS PAYMENT_FRACTION
FROM d
