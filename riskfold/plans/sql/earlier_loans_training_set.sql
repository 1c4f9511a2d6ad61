-- Earlier loans with their outcome and what was known before each decision.
WITH payments AS (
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
),
loans AS (
  SELECT p.*, o.days_late_max, o.n_unpaid
  FROM previous_applications p JOIN (
    SELECT SK_ID_PREV, max(DAYS_PAST_DUE) AS days_late_max,
      count(*) FILTER (DAYS_ENTRY_PAYMENT IS NULL AND AMT_PAYMENT IS NULL) AS n_unpaid
    FROM payments GROUP BY SK_ID_PREV
  ) o USING (SK_ID_PREV)
),
bureau AS (
  SELECT l.SK_ID_PREV AS loan,
    count(h.SK_ID_BUREAU) AS BUREAU_SK_ID_BUREAU_COUNT,
    min(h.DAYS_CREDIT - l.DAYS_DECISION) AS BUREAU_DAYS_CREDIT_MIN,
    max(h.DAYS_CREDIT - l.DAYS_DECISION) AS BUREAU_DAYS_CREDIT_MAX,
    avg(h.DAYS_CREDIT - l.DAYS_DECISION) AS BUREAU_DAYS_CREDIT_MEAN,
    coalesce(sum(CASE WHEN NOT isnan(h.AMT_CREDIT_SUM) THEN h.AMT_CREDIT_SUM END), 0) AS BUREAU_AMT_CREDIT_SUM_SUM,
    avg(CASE WHEN NOT isnan(h.AMT_CREDIT_SUM) THEN h.AMT_CREDIT_SUM END) AS BUREAU_AMT_CREDIT_SUM_MEAN
  FROM loans l JOIN bureau h ON h.SK_ID_CURR = l.SK_ID_CURR AND h.DAYS_CREDIT < l.DAYS_DECISION
  GROUP BY l.SK_ID_PREV
),
prev AS (
  SELECT l.SK_ID_PREV AS loan,
    count(h.SK_ID_PREV) AS PREV_SK_ID_PREV_COUNT,
    avg(CASE WHEN NOT isnan(h.AMT_APPLICATION) THEN h.AMT_APPLICATION END) AS PREV_AMT_APPLICATION_MEAN,
    max(CASE WHEN NOT isnan(h.AMT_APPLICATION) THEN h.AMT_APPLICATION END) AS PREV_AMT_APPLICATION_MAX,
    avg(CASE WHEN NOT isnan(h.CNT_PAYMENT) THEN h.CNT_PAYMENT END) AS PREV_CNT_PAYMENT_MEAN,
    coalesce(sum(CASE WHEN NOT isnan(h.CNT_PAYMENT) THEN h.CNT_PAYMENT END), 0) AS PREV_CNT_PAYMENT_SUM
  FROM loans l JOIN previous_applications h ON h.SK_ID_CURR = l.SK_ID_CURR AND h.DAYS_DECISION < l.DAYS_DECISION AND h.SK_ID_PREV IS DISTINCT FROM l.SK_ID_PREV
  GROUP BY l.SK_ID_PREV
),
instal AS (
  SELECT l.SK_ID_PREV AS loan,
    count(h.SK_ID_PREV) AS INSTAL_SK_ID_PREV_COUNT,
    max(h.DAYS_PAST_DUE) AS INSTAL_DAYS_PAST_DUE_MAX,
    avg(h.DAYS_PAST_DUE) AS INSTAL_DAYS_PAST_DUE_MEAN,
    coalesce(sum(h.DAYS_PAST_DUE), 0) AS INSTAL_DAYS_PAST_DUE_SUM,
    avg(h.PAYMENT_FRACTION) AS INSTAL_PAYMENT_FRACTION_MEAN,
    min(h.PAYMENT_FRACTION) AS INSTAL_PAYMENT_FRACTION_MIN,
    avg(h.AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MEAN,
    coalesce(sum(h.AMT_PAYMENT), 0) AS INSTAL_AMT_PAYMENT_SUM
  FROM loans l JOIN payments h ON h.SK_ID_CURR = l.SK_ID_CURR AND h.DAYS_ENTRY_PAYMENT < l.DAYS_DECISION AND h.SK_ID_PREV IS DISTINCT FROM l.SK_ID_PREV
  GROUP BY l.SK_ID_PREV
),
cc AS (
  SELECT l.SK_ID_PREV AS loan,
    avg(CASE WHEN NOT isnan(h.AMT_BALANCE) THEN h.AMT_BALANCE END) AS CC_AMT_BALANCE_MEAN,
    max(CASE WHEN NOT isnan(h.AMT_BALANCE) THEN h.AMT_BALANCE END) AS CC_AMT_BALANCE_MAX,
    coalesce(sum(CASE WHEN NOT isnan(h.AMT_DRAWINGS_CURRENT) THEN h.AMT_DRAWINGS_CURRENT END), 0) AS CC_AMT_DRAWINGS_CURRENT_SUM,
    max(CASE WHEN NOT isnan(h.AMT_DRAWINGS_CURRENT) THEN h.AMT_DRAWINGS_CURRENT END) AS CC_AMT_DRAWINGS_CURRENT_MAX,
    max(h.SK_DPD) AS CC_SK_DPD_MAX,
    CAST(coalesce(sum(h.SK_DPD), 0) AS BIGINT) AS CC_SK_DPD_SUM
  FROM loans l JOIN card_balances h ON h.SK_ID_CURR = l.SK_ID_CURR AND 30 * h.MONTHS_BALANCE < l.DAYS_DECISION AND h.SK_ID_PREV IS DISTINCT FROM l.SK_ID_PREV
  GROUP BY l.SK_ID_PREV
),
pos AS (
  SELECT l.SK_ID_PREV AS loan,
    max(h.SK_DPD) AS POS_SK_DPD_MAX,
    avg(h.SK_DPD) AS POS_SK_DPD_MEAN,
    avg(CASE WHEN NOT isnan(h.CNT_INSTALMENT_FUTURE) THEN h.CNT_INSTALMENT_FUTURE END) AS POS_CNT_INSTALMENT_FUTURE_MEAN,
    max(CASE WHEN NOT isnan(h.CNT_INSTALMENT_FUTURE) THEN h.CNT_INSTALMENT_FUTURE END) AS POS_CNT_INSTALMENT_FUTURE_MAX
  FROM loans l JOIN pos_balances h ON h.SK_ID_CURR = l.SK_ID_CURR AND 30 * h.MONTHS_BALANCE < l.DAYS_DECISION AND h.SK_ID_PREV IS DISTINCT FROM l.SK_ID_PREV
  GROUP BY l.SK_ID_PREV
)
SELECT SK_ID_PREV, SK_ID_CURR, days_late_max, n_unpaid, NAME_CONTRACT_TYPE,
  CASE WHEN NOT isnan(AMT_CREDIT) THEN AMT_CREDIT END AS AMT_CREDIT,
  CASE WHEN NOT isnan(AMT_ANNUITY) THEN AMT_ANNUITY END AS AMT_ANNUITY,
  CASE WHEN NOT isnan(AMT_GOODS_PRICE) THEN AMT_GOODS_PRICE END AS AMT_GOODS_PRICE,
  BUREAU_SK_ID_BUREAU_COUNT,
  BUREAU_DAYS_CREDIT_MIN,
  BUREAU_DAYS_CREDIT_MAX,
  BUREAU_DAYS_CREDIT_MEAN,
  BUREAU_AMT_CREDIT_SUM_SUM,
  BUREAU_AMT_CREDIT_SUM_MEAN,
  PREV_SK_ID_PREV_COUNT,
  PREV_AMT_APPLICATION_MEAN,
  PREV_AMT_APPLICATION_MAX,
  PREV_CNT_PAYMENT_MEAN,
  PREV_CNT_PAYMENT_SUM,
  INSTAL_SK_ID_PREV_COUNT,
  INSTAL_DAYS_PAST_DUE_MAX,
  INSTAL_DAYS_PAST_DUE_MEAN,
  INSTAL_DAYS_PAST_DUE_SUM,
  INSTAL_PAYMENT_FRACTION_MEAN,
  INSTAL_PAYMENT_FRACTION_MIN,
  INSTAL_AMT_PAYMENT_MEAN,
  INSTAL_AMT_PAYMENT_SUM,
  CC_AMT_BALANCE_MEAN,
  CC_AMT_BALANCE_MAX,
  CC_AMT_DRAWINGS_CURRENT_SUM,
  CC_AMT_DRAWINGS_CURRENT_MAX,
  CC_SK_DPD_MAX,
  CC_SK_DPD_SUM,
  POS_SK_DPD_MAX,
  POS_SK_DPD_MEAN,
  POS_CNT_INSTALMENT_FUTURE_MEAN,
  POS_CNT_INSTALMENT_FUTURE_MAX
FROM loans
LEFT JOIN bureau ON bureau.loan = SK_ID_PREV
LEFT JOIN prev ON prev.loan = SK_ID_PREV
LEFT JOIN instal ON instal.loan = SK_ID_PREV
LEFT JOIN cc ON cc.loan = SK_ID_PREV
LEFT JOIN pos ON pos.loan = SK_ID_PREV
