-- All five history rollups side by side, one row per applicant id seen in any history table.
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
inst AS (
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
),
bur_src AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU, DAYS_CREDIT,
         CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS AMT_CREDIT_SUM,
         CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT
  FROM bureau WHERE SK_ID_CURR IS NOT NULL
),
bur AS (
SELECT SK_ID_CURR,
       CAST(count(SK_ID_BUREAU) AS BIGINT) AS BUREAU_SK_ID_BUREAU_COUNT,
       CAST(min(DAYS_CREDIT) AS BIGINT) AS BUREAU_DAYS_CREDIT_MIN,
       CAST(max(DAYS_CREDIT) AS BIGINT) AS BUREAU_DAYS_CREDIT_MAX,
       avg(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
       coalesce(sum(AMT_CREDIT_SUM), 0.0) AS BUREAU_AMT_CREDIT_SUM_SUM,
       avg(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MEAN,
       coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0) AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
       avg(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MEAN
FROM bur_src GROUP BY SK_ID_CURR
),
prev_src AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
         CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS AMT_APPLICATION,
         CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END AS CNT_PAYMENT
  FROM previous_applications WHERE SK_ID_CURR IS NOT NULL
),
prev AS (
SELECT SK_ID_CURR,
       CAST(count(SK_ID_PREV) AS BIGINT) AS PREV_SK_ID_PREV_COUNT,
       avg(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MEAN,
       max(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MAX,
       avg(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MEAN,
       coalesce(sum(CNT_PAYMENT), 0.0) AS PREV_CNT_PAYMENT_SUM
FROM prev_src GROUP BY SK_ID_CURR
),
card_src AS (
  SELECT SK_ID_CURR, SK_DPD,
         CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS AMT_BALANCE,
         CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END AS AMT_DRAWINGS_CURRENT
  FROM card_balances WHERE SK_ID_CURR IS NOT NULL
),
card AS (
SELECT SK_ID_CURR,
       avg(AMT_BALANCE) AS CC_AMT_BALANCE_MEAN,
       max(AMT_BALANCE) AS CC_AMT_BALANCE_MAX,
       coalesce(sum(AMT_DRAWINGS_CURRENT), 0.0) AS CC_AMT_DRAWINGS_CURRENT_SUM,
       max(AMT_DRAWINGS_CURRENT) AS CC_AMT_DRAWINGS_CURRENT_MAX,
       CAST(max(SK_DPD) AS BIGINT) AS CC_SK_DPD_MAX,
       CAST(coalesce(sum(SK_DPD), 0) AS BIGINT) AS CC_SK_DPD_SUM
FROM card_src GROUP BY SK_ID_CURR
),
pos_src AS (
  SELECT SK_ID_CURR, SK_DPD,
         CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END AS CNT_INSTALMENT_FUTURE
  FROM pos_balances WHERE SK_ID_CURR IS NOT NULL
),
pos AS (
SELECT SK_ID_CURR,
       CAST(max(SK_DPD) AS BIGINT) AS POS_SK_DPD_MAX,
       avg(SK_DPD) AS POS_SK_DPD_MEAN,
       avg(CNT_INSTALMENT_FUTURE) AS POS_CNT_INSTALMENT_FUTURE_MEAN,
       max(CNT_INSTALMENT_FUTURE) AS POS_CNT_INSTALMENT_FUTURE_MAX
FROM pos_src GROUP BY SK_ID_CURR
),
ids AS (
  SELECT SK_ID_CURR FROM bureau WHERE SK_ID_CURR IS NOT NULL
  UNION SELECT SK_ID_CURR FROM previous_applications WHERE SK_ID_CURR IS NOT NULL
  UNION SELECT SK_ID_CURR FROM installments WHERE SK_ID_CURR IS NOT NULL
  UNION SELECT SK_ID_CURR FROM card_balances WHERE SK_ID_CURR IS NOT NULL
  UNION SELECT SK_ID_CURR FROM pos_balances WHERE SK_ID_CURR IS NOT NULL
)
SELECT ids.SK_ID_CURR,
       bur.BUREAU_SK_ID_BUREAU_COUNT,
       bur.BUREAU_DAYS_CREDIT_MIN,
       bur.BUREAU_DAYS_CREDIT_MAX,
       bur.BUREAU_DAYS_CREDIT_MEAN,
       bur.BUREAU_AMT_CREDIT_SUM_SUM,
       bur.BUREAU_AMT_CREDIT_SUM_MEAN,
       bur.BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
       bur.BUREAU_AMT_CREDIT_SUM_DEBT_MEAN,
       prev.PREV_SK_ID_PREV_COUNT,
       prev.PREV_AMT_APPLICATION_MEAN,
       prev.PREV_AMT_APPLICATION_MAX,
       prev.PREV_CNT_PAYMENT_MEAN,
       prev.PREV_CNT_PAYMENT_SUM,
       inst.INSTAL_SK_ID_PREV_COUNT,
       inst.INSTAL_DAYS_PAST_DUE_MAX,
       inst.INSTAL_DAYS_PAST_DUE_MEAN,
       inst.INSTAL_DAYS_PAST_DUE_SUM,
       inst.INSTAL_PAYMENT_FRACTION_MEAN,
       inst.INSTAL_PAYMENT_FRACTION_MIN,
       inst.INSTAL_AMT_PAYMENT_MEAN,
       inst.INSTAL_AMT_PAYMENT_SUM,
       card.CC_AMT_BALANCE_MEAN,
       card.CC_AMT_BALANCE_MAX,
       card.CC_AMT_DRAWINGS_CURRENT_SUM,
       card.CC_AMT_DRAWINGS_CURRENT_MAX,
       card.CC_SK_DPD_MAX,
       card.CC_SK_DPD_SUM,
       pos.POS_SK_DPD_MAX,
       pos.POS_SK_DPD_MEAN,
       pos.POS_CNT_INSTALMENT_FUTURE_MEAN,
       pos.POS_CNT_INSTALMENT_FUTURE_MAX
FROM ids
LEFT JOIN bur ON ids.SK_ID_CURR = bur.SK_ID_CURR
LEFT JOIN prev ON ids.SK_ID_CURR = prev.SK_ID_CURR
LEFT JOIN inst ON ids.SK_ID_CURR = inst.SK_ID_CURR
LEFT JOIN card ON ids.SK_ID_CURR = card.SK_ID_CURR
LEFT JOIN pos ON ids.SK_ID_CURR = pos.SK_ID_CURR
