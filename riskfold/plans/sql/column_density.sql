-- Fill rate of every column of the wide feature table and the 70% keep rule (key and label always kept).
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
),
hist AS (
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
),
joined AS (
  SELECT a.SK_ID_CURR, a.TARGET, a.NAME_CONTRACT_TYPE, a.CODE_GENDER, a.FLAG_OWN_CAR, a.FLAG_OWN_REALTY, a.CNT_CHILDREN, CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, a.NAME_TYPE_SUITE, a.NAME_INCOME_TYPE, a.NAME_EDUCATION_TYPE, a.NAME_FAMILY_STATUS, a.NAME_HOUSING_TYPE, CASE WHEN isnan(a.REGION_POPULATION_RELATIVE) THEN NULL ELSE a.REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE, a.DAYS_BIRTH, CASE WHEN a.DAYS_EMPLOYED <> 365243 THEN a.DAYS_EMPLOYED END AS DAYS_EMPLOYED, CASE WHEN isnan(a.DAYS_REGISTRATION) THEN NULL ELSE a.DAYS_REGISTRATION END AS DAYS_REGISTRATION, a.DAYS_ID_PUBLISH, CASE WHEN isnan(a.OWN_CAR_AGE) THEN NULL ELSE a.OWN_CAR_AGE END AS OWN_CAR_AGE, a.FLAG_MOBIL, a.FLAG_EMP_PHONE, a.FLAG_WORK_PHONE, a.FLAG_CONT_MOBILE, a.FLAG_PHONE, a.FLAG_EMAIL, a.OCCUPATION_TYPE, CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, a.REGION_RATING_CLIENT, a.REGION_RATING_CLIENT_W_CITY, a.WEEKDAY_APPR_PROCESS_START, a.HOUR_APPR_PROCESS_START, a.REG_REGION_NOT_LIVE_REGION, a.REG_REGION_NOT_WORK_REGION, a.LIVE_REGION_NOT_WORK_REGION, a.REG_CITY_NOT_LIVE_CITY, a.REG_CITY_NOT_WORK_CITY, a.LIVE_CITY_NOT_WORK_CITY, a.ORGANIZATION_TYPE, CASE WHEN isnan(a.EXT_SOURCE_1) THEN NULL ELSE a.EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(a.EXT_SOURCE_2) THEN NULL ELSE a.EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(a.EXT_SOURCE_3) THEN NULL ELSE a.EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN isnan(a.APARTMENTS_AVG) THEN NULL ELSE a.APARTMENTS_AVG END AS APARTMENTS_AVG, CASE WHEN isnan(a.COMMONAREA_AVG) THEN NULL ELSE a.COMMONAREA_AVG END AS COMMONAREA_AVG, CASE WHEN isnan(a.TOTALAREA_MODE) THEN NULL ELSE a.TOTALAREA_MODE END AS TOTALAREA_MODE, a.EMERGENCYSTATE_MODE, CASE WHEN isnan(a.OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE a.OBS_30_CNT_SOCIAL_CIRCLE END AS OBS_30_CNT_SOCIAL_CIRCLE, CASE WHEN isnan(a.DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE a.DEF_30_CNT_SOCIAL_CIRCLE END AS DEF_30_CNT_SOCIAL_CIRCLE, CASE WHEN isnan(a.OBS_60_CNT_SOCIAL_CIRCLE) THEN NULL ELSE a.OBS_60_CNT_SOCIAL_CIRCLE END AS OBS_60_CNT_SOCIAL_CIRCLE, CASE WHEN isnan(a.DEF_60_CNT_SOCIAL_CIRCLE) THEN NULL ELSE a.DEF_60_CNT_SOCIAL_CIRCLE END AS DEF_60_CNT_SOCIAL_CIRCLE, CASE WHEN isnan(a.DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE a.DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, a.FLAG_DOCUMENT_2, a.FLAG_DOCUMENT_3, a.FLAG_DOCUMENT_4, a.FLAG_DOCUMENT_5, a.FLAG_DOCUMENT_6, a.FLAG_DOCUMENT_7, a.FLAG_DOCUMENT_8, a.FLAG_DOCUMENT_9, a.FLAG_DOCUMENT_10, a.FLAG_DOCUMENT_11, a.FLAG_DOCUMENT_12, a.FLAG_DOCUMENT_13, a.FLAG_DOCUMENT_14, a.FLAG_DOCUMENT_15, a.FLAG_DOCUMENT_16, a.FLAG_DOCUMENT_17, a.FLAG_DOCUMENT_18, a.FLAG_DOCUMENT_19, a.FLAG_DOCUMENT_20, a.FLAG_DOCUMENT_21, CASE WHEN isnan(a.AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE a.AMT_REQ_CREDIT_BUREAU_HOUR END AS AMT_REQ_CREDIT_BUREAU_HOUR, CASE WHEN isnan(a.AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE a.AMT_REQ_CREDIT_BUREAU_DAY END AS AMT_REQ_CREDIT_BUREAU_DAY, CASE WHEN isnan(a.AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE a.AMT_REQ_CREDIT_BUREAU_WEEK END AS AMT_REQ_CREDIT_BUREAU_WEEK, CASE WHEN isnan(a.AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE a.AMT_REQ_CREDIT_BUREAU_MON END AS AMT_REQ_CREDIT_BUREAU_MON, CASE WHEN isnan(a.AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE a.AMT_REQ_CREDIT_BUREAU_QRT END AS AMT_REQ_CREDIT_BUREAU_QRT, CASE WHEN isnan(a.AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE a.AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR, h.BUREAU_SK_ID_BUREAU_COUNT, h.BUREAU_DAYS_CREDIT_MIN, h.BUREAU_DAYS_CREDIT_MAX, h.BUREAU_DAYS_CREDIT_MEAN, h.BUREAU_AMT_CREDIT_SUM_SUM, h.BUREAU_AMT_CREDIT_SUM_MEAN, h.BUREAU_AMT_CREDIT_SUM_DEBT_SUM, h.BUREAU_AMT_CREDIT_SUM_DEBT_MEAN, h.PREV_SK_ID_PREV_COUNT, h.PREV_AMT_APPLICATION_MEAN, h.PREV_AMT_APPLICATION_MAX, h.PREV_CNT_PAYMENT_MEAN, h.PREV_CNT_PAYMENT_SUM, h.INSTAL_SK_ID_PREV_COUNT, h.INSTAL_DAYS_PAST_DUE_MAX, h.INSTAL_DAYS_PAST_DUE_MEAN, h.INSTAL_DAYS_PAST_DUE_SUM, h.INSTAL_PAYMENT_FRACTION_MEAN, h.INSTAL_PAYMENT_FRACTION_MIN, h.INSTAL_AMT_PAYMENT_MEAN, h.INSTAL_AMT_PAYMENT_SUM, h.CC_AMT_BALANCE_MEAN, h.CC_AMT_BALANCE_MAX, h.CC_AMT_DRAWINGS_CURRENT_SUM, h.CC_AMT_DRAWINGS_CURRENT_MAX, h.CC_SK_DPD_MAX, h.CC_SK_DPD_SUM, h.POS_SK_DPD_MAX, h.POS_SK_DPD_MEAN, h.POS_CNT_INSTALMENT_FUTURE_MEAN, h.POS_CNT_INSTALMENT_FUTURE_MAX
  FROM applications a LEFT JOIN hist h ON a.SK_ID_CURR = h.SK_ID_CURR
),
wide AS (
  SELECT w.*, CASE WHEN w.AMT_INCOME_TOTAL <> 0 AND isfinite(CAST(w.AMT_CREDIT AS DOUBLE) / w.AMT_INCOME_TOTAL) THEN CAST(w.AMT_CREDIT AS DOUBLE) / w.AMT_INCOME_TOTAL END AS CREDIT_TO_INCOME_RATIO, CASE WHEN w.AMT_INCOME_TOTAL <> 0 AND isfinite(CAST(w.AMT_ANNUITY AS DOUBLE) / w.AMT_INCOME_TOTAL) THEN CAST(w.AMT_ANNUITY AS DOUBLE) / w.AMT_INCOME_TOTAL END AS ANNUITY_TO_INCOME_RATIO, CASE WHEN w.AMT_ANNUITY <> 0 AND isfinite(CAST(w.AMT_CREDIT AS DOUBLE) / w.AMT_ANNUITY) THEN CAST(w.AMT_CREDIT AS DOUBLE) / w.AMT_ANNUITY END AS CREDIT_TO_ANNUITY_RATIO, CASE WHEN CAST(w.DAYS_BIRTH AS DOUBLE) <> 0 AND isfinite(CAST(w.DAYS_EMPLOYED AS DOUBLE) / CAST(w.DAYS_BIRTH AS DOUBLE)) THEN CAST(w.DAYS_EMPLOYED AS DOUBLE) / CAST(w.DAYS_BIRTH AS DOUBLE) END AS DAYS_EMPLOYED_PERCENT, CASE WHEN CAST(1 + w.CNT_CHILDREN AS DOUBLE) <> 0 AND isfinite(CAST(w.AMT_INCOME_TOTAL AS DOUBLE) / CAST(1 + w.CNT_CHILDREN AS DOUBLE)) THEN CAST(w.AMT_INCOME_TOTAL AS DOUBLE) / CAST(1 + w.CNT_CHILDREN AS DOUBLE) END AS INCOME_PER_CHILD, CASE WHEN CAST(1 + w.CNT_CHILDREN AS DOUBLE) <> 0 AND isfinite(CAST(w.AMT_CREDIT AS DOUBLE) / CAST(1 + w.CNT_CHILDREN AS DOUBLE)) THEN CAST(w.AMT_CREDIT AS DOUBLE) / CAST(1 + w.CNT_CHILDREN AS DOUBLE) END AS CREDIT_PER_CHILD FROM joined w
),
counts AS (
  SELECT 1 AS position, 'SK_ID_CURR' AS column_name, count(SK_ID_CURR) AS non_null FROM wide
  UNION ALL SELECT 2 AS position, 'TARGET' AS column_name, count(TARGET) AS non_null FROM wide
  UNION ALL SELECT 3 AS position, 'NAME_CONTRACT_TYPE' AS column_name, count(NAME_CONTRACT_TYPE) AS non_null FROM wide
  UNION ALL SELECT 4 AS position, 'CODE_GENDER' AS column_name, count(CODE_GENDER) AS non_null FROM wide
  UNION ALL SELECT 5 AS position, 'FLAG_OWN_CAR' AS column_name, count(FLAG_OWN_CAR) AS non_null FROM wide
  UNION ALL SELECT 6 AS position, 'FLAG_OWN_REALTY' AS column_name, count(FLAG_OWN_REALTY) AS non_null FROM wide
  UNION ALL SELECT 7 AS position, 'CNT_CHILDREN' AS column_name, count(CNT_CHILDREN) AS non_null FROM wide
  UNION ALL SELECT 8 AS position, 'AMT_INCOME_TOTAL' AS column_name, count(CASE WHEN AMT_INCOME_TOTAL IS NOT NULL AND isfinite(AMT_INCOME_TOTAL) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 9 AS position, 'AMT_CREDIT' AS column_name, count(CASE WHEN AMT_CREDIT IS NOT NULL AND isfinite(AMT_CREDIT) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 10 AS position, 'AMT_ANNUITY' AS column_name, count(CASE WHEN AMT_ANNUITY IS NOT NULL AND isfinite(AMT_ANNUITY) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 11 AS position, 'AMT_GOODS_PRICE' AS column_name, count(CASE WHEN AMT_GOODS_PRICE IS NOT NULL AND isfinite(AMT_GOODS_PRICE) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 12 AS position, 'NAME_TYPE_SUITE' AS column_name, count(NAME_TYPE_SUITE) AS non_null FROM wide
  UNION ALL SELECT 13 AS position, 'NAME_INCOME_TYPE' AS column_name, count(NAME_INCOME_TYPE) AS non_null FROM wide
  UNION ALL SELECT 14 AS position, 'NAME_EDUCATION_TYPE' AS column_name, count(NAME_EDUCATION_TYPE) AS non_null FROM wide
  UNION ALL SELECT 15 AS position, 'NAME_FAMILY_STATUS' AS column_name, count(NAME_FAMILY_STATUS) AS non_null FROM wide
  UNION ALL SELECT 16 AS position, 'NAME_HOUSING_TYPE' AS column_name, count(NAME_HOUSING_TYPE) AS non_null FROM wide
  UNION ALL SELECT 17 AS position, 'REGION_POPULATION_RELATIVE' AS column_name, count(CASE WHEN REGION_POPULATION_RELATIVE IS NOT NULL AND isfinite(REGION_POPULATION_RELATIVE) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 18 AS position, 'DAYS_BIRTH' AS column_name, count(DAYS_BIRTH) AS non_null FROM wide
  UNION ALL SELECT 19 AS position, 'DAYS_EMPLOYED' AS column_name, count(DAYS_EMPLOYED) AS non_null FROM wide
  UNION ALL SELECT 20 AS position, 'DAYS_REGISTRATION' AS column_name, count(CASE WHEN DAYS_REGISTRATION IS NOT NULL AND isfinite(DAYS_REGISTRATION) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 21 AS position, 'DAYS_ID_PUBLISH' AS column_name, count(DAYS_ID_PUBLISH) AS non_null FROM wide
  UNION ALL SELECT 22 AS position, 'OWN_CAR_AGE' AS column_name, count(CASE WHEN OWN_CAR_AGE IS NOT NULL AND isfinite(OWN_CAR_AGE) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 23 AS position, 'FLAG_MOBIL' AS column_name, count(FLAG_MOBIL) AS non_null FROM wide
  UNION ALL SELECT 24 AS position, 'FLAG_EMP_PHONE' AS column_name, count(FLAG_EMP_PHONE) AS non_null FROM wide
  UNION ALL SELECT 25 AS position, 'FLAG_WORK_PHONE' AS column_name, count(FLAG_WORK_PHONE) AS non_null FROM wide
  UNION ALL SELECT 26 AS position, 'FLAG_CONT_MOBILE' AS column_name, count(FLAG_CONT_MOBILE) AS non_null FROM wide
  UNION ALL SELECT 27 AS position, 'FLAG_PHONE' AS column_name, count(FLAG_PHONE) AS non_null FROM wide
  UNION ALL SELECT 28 AS position, 'FLAG_EMAIL' AS column_name, count(FLAG_EMAIL) AS non_null FROM wide
  UNION ALL SELECT 29 AS position, 'OCCUPATION_TYPE' AS column_name, count(OCCUPATION_TYPE) AS non_null FROM wide
  UNION ALL SELECT 30 AS position, 'CNT_FAM_MEMBERS' AS column_name, count(CASE WHEN CNT_FAM_MEMBERS IS NOT NULL AND isfinite(CNT_FAM_MEMBERS) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 31 AS position, 'REGION_RATING_CLIENT' AS column_name, count(REGION_RATING_CLIENT) AS non_null FROM wide
  UNION ALL SELECT 32 AS position, 'REGION_RATING_CLIENT_W_CITY' AS column_name, count(REGION_RATING_CLIENT_W_CITY) AS non_null FROM wide
  UNION ALL SELECT 33 AS position, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(WEEKDAY_APPR_PROCESS_START) AS non_null FROM wide
  UNION ALL SELECT 34 AS position, 'HOUR_APPR_PROCESS_START' AS column_name, count(HOUR_APPR_PROCESS_START) AS non_null FROM wide
  UNION ALL SELECT 35 AS position, 'REG_REGION_NOT_LIVE_REGION' AS column_name, count(REG_REGION_NOT_LIVE_REGION) AS non_null FROM wide
  UNION ALL SELECT 36 AS position, 'REG_REGION_NOT_WORK_REGION' AS column_name, count(REG_REGION_NOT_WORK_REGION) AS non_null FROM wide
  UNION ALL SELECT 37 AS position, 'LIVE_REGION_NOT_WORK_REGION' AS column_name, count(LIVE_REGION_NOT_WORK_REGION) AS non_null FROM wide
  UNION ALL SELECT 38 AS position, 'REG_CITY_NOT_LIVE_CITY' AS column_name, count(REG_CITY_NOT_LIVE_CITY) AS non_null FROM wide
  UNION ALL SELECT 39 AS position, 'REG_CITY_NOT_WORK_CITY' AS column_name, count(REG_CITY_NOT_WORK_CITY) AS non_null FROM wide
  UNION ALL SELECT 40 AS position, 'LIVE_CITY_NOT_WORK_CITY' AS column_name, count(LIVE_CITY_NOT_WORK_CITY) AS non_null FROM wide
  UNION ALL SELECT 41 AS position, 'ORGANIZATION_TYPE' AS column_name, count(ORGANIZATION_TYPE) AS non_null FROM wide
  UNION ALL SELECT 42 AS position, 'EXT_SOURCE_1' AS column_name, count(CASE WHEN EXT_SOURCE_1 IS NOT NULL AND isfinite(EXT_SOURCE_1) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 43 AS position, 'EXT_SOURCE_2' AS column_name, count(CASE WHEN EXT_SOURCE_2 IS NOT NULL AND isfinite(EXT_SOURCE_2) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 44 AS position, 'EXT_SOURCE_3' AS column_name, count(CASE WHEN EXT_SOURCE_3 IS NOT NULL AND isfinite(EXT_SOURCE_3) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 45 AS position, 'APARTMENTS_AVG' AS column_name, count(CASE WHEN APARTMENTS_AVG IS NOT NULL AND isfinite(APARTMENTS_AVG) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 46 AS position, 'COMMONAREA_AVG' AS column_name, count(CASE WHEN COMMONAREA_AVG IS NOT NULL AND isfinite(COMMONAREA_AVG) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 47 AS position, 'TOTALAREA_MODE' AS column_name, count(CASE WHEN TOTALAREA_MODE IS NOT NULL AND isfinite(TOTALAREA_MODE) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 48 AS position, 'EMERGENCYSTATE_MODE' AS column_name, count(EMERGENCYSTATE_MODE) AS non_null FROM wide
  UNION ALL SELECT 49 AS position, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, count(CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE IS NOT NULL AND isfinite(OBS_30_CNT_SOCIAL_CIRCLE) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 50 AS position, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, count(CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE IS NOT NULL AND isfinite(DEF_30_CNT_SOCIAL_CIRCLE) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 51 AS position, 'OBS_60_CNT_SOCIAL_CIRCLE' AS column_name, count(CASE WHEN OBS_60_CNT_SOCIAL_CIRCLE IS NOT NULL AND isfinite(OBS_60_CNT_SOCIAL_CIRCLE) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 52 AS position, 'DEF_60_CNT_SOCIAL_CIRCLE' AS column_name, count(CASE WHEN DEF_60_CNT_SOCIAL_CIRCLE IS NOT NULL AND isfinite(DEF_60_CNT_SOCIAL_CIRCLE) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 53 AS position, 'DAYS_LAST_PHONE_CHANGE' AS column_name, count(CASE WHEN DAYS_LAST_PHONE_CHANGE IS NOT NULL AND isfinite(DAYS_LAST_PHONE_CHANGE) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 54 AS position, 'FLAG_DOCUMENT_2' AS column_name, count(FLAG_DOCUMENT_2) AS non_null FROM wide
  UNION ALL SELECT 55 AS position, 'FLAG_DOCUMENT_3' AS column_name, count(FLAG_DOCUMENT_3) AS non_null FROM wide
  UNION ALL SELECT 56 AS position, 'FLAG_DOCUMENT_4' AS column_name, count(FLAG_DOCUMENT_4) AS non_null FROM wide
  UNION ALL SELECT 57 AS position, 'FLAG_DOCUMENT_5' AS column_name, count(FLAG_DOCUMENT_5) AS non_null FROM wide
  UNION ALL SELECT 58 AS position, 'FLAG_DOCUMENT_6' AS column_name, count(FLAG_DOCUMENT_6) AS non_null FROM wide
  UNION ALL SELECT 59 AS position, 'FLAG_DOCUMENT_7' AS column_name, count(FLAG_DOCUMENT_7) AS non_null FROM wide
  UNION ALL SELECT 60 AS position, 'FLAG_DOCUMENT_8' AS column_name, count(FLAG_DOCUMENT_8) AS non_null FROM wide
  UNION ALL SELECT 61 AS position, 'FLAG_DOCUMENT_9' AS column_name, count(FLAG_DOCUMENT_9) AS non_null FROM wide
  UNION ALL SELECT 62 AS position, 'FLAG_DOCUMENT_10' AS column_name, count(FLAG_DOCUMENT_10) AS non_null FROM wide
  UNION ALL SELECT 63 AS position, 'FLAG_DOCUMENT_11' AS column_name, count(FLAG_DOCUMENT_11) AS non_null FROM wide
  UNION ALL SELECT 64 AS position, 'FLAG_DOCUMENT_12' AS column_name, count(FLAG_DOCUMENT_12) AS non_null FROM wide
  UNION ALL SELECT 65 AS position, 'FLAG_DOCUMENT_13' AS column_name, count(FLAG_DOCUMENT_13) AS non_null FROM wide
  UNION ALL SELECT 66 AS position, 'FLAG_DOCUMENT_14' AS column_name, count(FLAG_DOCUMENT_14) AS non_null FROM wide
  UNION ALL SELECT 67 AS position, 'FLAG_DOCUMENT_15' AS column_name, count(FLAG_DOCUMENT_15) AS non_null FROM wide
  UNION ALL SELECT 68 AS position, 'FLAG_DOCUMENT_16' AS column_name, count(FLAG_DOCUMENT_16) AS non_null FROM wide
  UNION ALL SELECT 69 AS position, 'FLAG_DOCUMENT_17' AS column_name, count(FLAG_DOCUMENT_17) AS non_null FROM wide
  UNION ALL SELECT 70 AS position, 'FLAG_DOCUMENT_18' AS column_name, count(FLAG_DOCUMENT_18) AS non_null FROM wide
  UNION ALL SELECT 71 AS position, 'FLAG_DOCUMENT_19' AS column_name, count(FLAG_DOCUMENT_19) AS non_null FROM wide
  UNION ALL SELECT 72 AS position, 'FLAG_DOCUMENT_20' AS column_name, count(FLAG_DOCUMENT_20) AS non_null FROM wide
  UNION ALL SELECT 73 AS position, 'FLAG_DOCUMENT_21' AS column_name, count(FLAG_DOCUMENT_21) AS non_null FROM wide
  UNION ALL SELECT 74 AS position, 'AMT_REQ_CREDIT_BUREAU_HOUR' AS column_name, count(CASE WHEN AMT_REQ_CREDIT_BUREAU_HOUR IS NOT NULL AND isfinite(AMT_REQ_CREDIT_BUREAU_HOUR) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 75 AS position, 'AMT_REQ_CREDIT_BUREAU_DAY' AS column_name, count(CASE WHEN AMT_REQ_CREDIT_BUREAU_DAY IS NOT NULL AND isfinite(AMT_REQ_CREDIT_BUREAU_DAY) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 76 AS position, 'AMT_REQ_CREDIT_BUREAU_WEEK' AS column_name, count(CASE WHEN AMT_REQ_CREDIT_BUREAU_WEEK IS NOT NULL AND isfinite(AMT_REQ_CREDIT_BUREAU_WEEK) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 77 AS position, 'AMT_REQ_CREDIT_BUREAU_MON' AS column_name, count(CASE WHEN AMT_REQ_CREDIT_BUREAU_MON IS NOT NULL AND isfinite(AMT_REQ_CREDIT_BUREAU_MON) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 78 AS position, 'AMT_REQ_CREDIT_BUREAU_QRT' AS column_name, count(CASE WHEN AMT_REQ_CREDIT_BUREAU_QRT IS NOT NULL AND isfinite(AMT_REQ_CREDIT_BUREAU_QRT) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 79 AS position, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, count(CASE WHEN AMT_REQ_CREDIT_BUREAU_YEAR IS NOT NULL AND isfinite(AMT_REQ_CREDIT_BUREAU_YEAR) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 80 AS position, 'BUREAU_SK_ID_BUREAU_COUNT' AS column_name, count(BUREAU_SK_ID_BUREAU_COUNT) AS non_null FROM wide
  UNION ALL SELECT 81 AS position, 'BUREAU_DAYS_CREDIT_MIN' AS column_name, count(BUREAU_DAYS_CREDIT_MIN) AS non_null FROM wide
  UNION ALL SELECT 82 AS position, 'BUREAU_DAYS_CREDIT_MAX' AS column_name, count(BUREAU_DAYS_CREDIT_MAX) AS non_null FROM wide
  UNION ALL SELECT 83 AS position, 'BUREAU_DAYS_CREDIT_MEAN' AS column_name, count(CASE WHEN BUREAU_DAYS_CREDIT_MEAN IS NOT NULL AND isfinite(BUREAU_DAYS_CREDIT_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 84 AS position, 'BUREAU_AMT_CREDIT_SUM_SUM' AS column_name, count(CASE WHEN BUREAU_AMT_CREDIT_SUM_SUM IS NOT NULL AND isfinite(BUREAU_AMT_CREDIT_SUM_SUM) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 85 AS position, 'BUREAU_AMT_CREDIT_SUM_MEAN' AS column_name, count(CASE WHEN BUREAU_AMT_CREDIT_SUM_MEAN IS NOT NULL AND isfinite(BUREAU_AMT_CREDIT_SUM_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 86 AS position, 'BUREAU_AMT_CREDIT_SUM_DEBT_SUM' AS column_name, count(CASE WHEN BUREAU_AMT_CREDIT_SUM_DEBT_SUM IS NOT NULL AND isfinite(BUREAU_AMT_CREDIT_SUM_DEBT_SUM) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 87 AS position, 'BUREAU_AMT_CREDIT_SUM_DEBT_MEAN' AS column_name, count(CASE WHEN BUREAU_AMT_CREDIT_SUM_DEBT_MEAN IS NOT NULL AND isfinite(BUREAU_AMT_CREDIT_SUM_DEBT_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 88 AS position, 'PREV_SK_ID_PREV_COUNT' AS column_name, count(PREV_SK_ID_PREV_COUNT) AS non_null FROM wide
  UNION ALL SELECT 89 AS position, 'PREV_AMT_APPLICATION_MEAN' AS column_name, count(CASE WHEN PREV_AMT_APPLICATION_MEAN IS NOT NULL AND isfinite(PREV_AMT_APPLICATION_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 90 AS position, 'PREV_AMT_APPLICATION_MAX' AS column_name, count(CASE WHEN PREV_AMT_APPLICATION_MAX IS NOT NULL AND isfinite(PREV_AMT_APPLICATION_MAX) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 91 AS position, 'PREV_CNT_PAYMENT_MEAN' AS column_name, count(CASE WHEN PREV_CNT_PAYMENT_MEAN IS NOT NULL AND isfinite(PREV_CNT_PAYMENT_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 92 AS position, 'PREV_CNT_PAYMENT_SUM' AS column_name, count(CASE WHEN PREV_CNT_PAYMENT_SUM IS NOT NULL AND isfinite(PREV_CNT_PAYMENT_SUM) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 93 AS position, 'INSTAL_SK_ID_PREV_COUNT' AS column_name, count(INSTAL_SK_ID_PREV_COUNT) AS non_null FROM wide
  UNION ALL SELECT 94 AS position, 'INSTAL_DAYS_PAST_DUE_MAX' AS column_name, count(CASE WHEN INSTAL_DAYS_PAST_DUE_MAX IS NOT NULL AND isfinite(INSTAL_DAYS_PAST_DUE_MAX) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 95 AS position, 'INSTAL_DAYS_PAST_DUE_MEAN' AS column_name, count(CASE WHEN INSTAL_DAYS_PAST_DUE_MEAN IS NOT NULL AND isfinite(INSTAL_DAYS_PAST_DUE_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 96 AS position, 'INSTAL_DAYS_PAST_DUE_SUM' AS column_name, count(CASE WHEN INSTAL_DAYS_PAST_DUE_SUM IS NOT NULL AND isfinite(INSTAL_DAYS_PAST_DUE_SUM) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 97 AS position, 'INSTAL_PAYMENT_FRACTION_MEAN' AS column_name, count(CASE WHEN INSTAL_PAYMENT_FRACTION_MEAN IS NOT NULL AND isfinite(INSTAL_PAYMENT_FRACTION_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 98 AS position, 'INSTAL_PAYMENT_FRACTION_MIN' AS column_name, count(CASE WHEN INSTAL_PAYMENT_FRACTION_MIN IS NOT NULL AND isfinite(INSTAL_PAYMENT_FRACTION_MIN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 99 AS position, 'INSTAL_AMT_PAYMENT_MEAN' AS column_name, count(CASE WHEN INSTAL_AMT_PAYMENT_MEAN IS NOT NULL AND isfinite(INSTAL_AMT_PAYMENT_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 100 AS position, 'INSTAL_AMT_PAYMENT_SUM' AS column_name, count(CASE WHEN INSTAL_AMT_PAYMENT_SUM IS NOT NULL AND isfinite(INSTAL_AMT_PAYMENT_SUM) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 101 AS position, 'CC_AMT_BALANCE_MEAN' AS column_name, count(CASE WHEN CC_AMT_BALANCE_MEAN IS NOT NULL AND isfinite(CC_AMT_BALANCE_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 102 AS position, 'CC_AMT_BALANCE_MAX' AS column_name, count(CASE WHEN CC_AMT_BALANCE_MAX IS NOT NULL AND isfinite(CC_AMT_BALANCE_MAX) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 103 AS position, 'CC_AMT_DRAWINGS_CURRENT_SUM' AS column_name, count(CASE WHEN CC_AMT_DRAWINGS_CURRENT_SUM IS NOT NULL AND isfinite(CC_AMT_DRAWINGS_CURRENT_SUM) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 104 AS position, 'CC_AMT_DRAWINGS_CURRENT_MAX' AS column_name, count(CASE WHEN CC_AMT_DRAWINGS_CURRENT_MAX IS NOT NULL AND isfinite(CC_AMT_DRAWINGS_CURRENT_MAX) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 105 AS position, 'CC_SK_DPD_MAX' AS column_name, count(CC_SK_DPD_MAX) AS non_null FROM wide
  UNION ALL SELECT 106 AS position, 'CC_SK_DPD_SUM' AS column_name, count(CC_SK_DPD_SUM) AS non_null FROM wide
  UNION ALL SELECT 107 AS position, 'POS_SK_DPD_MAX' AS column_name, count(POS_SK_DPD_MAX) AS non_null FROM wide
  UNION ALL SELECT 108 AS position, 'POS_SK_DPD_MEAN' AS column_name, count(CASE WHEN POS_SK_DPD_MEAN IS NOT NULL AND isfinite(POS_SK_DPD_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 109 AS position, 'POS_CNT_INSTALMENT_FUTURE_MEAN' AS column_name, count(CASE WHEN POS_CNT_INSTALMENT_FUTURE_MEAN IS NOT NULL AND isfinite(POS_CNT_INSTALMENT_FUTURE_MEAN) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 110 AS position, 'POS_CNT_INSTALMENT_FUTURE_MAX' AS column_name, count(CASE WHEN POS_CNT_INSTALMENT_FUTURE_MAX IS NOT NULL AND isfinite(POS_CNT_INSTALMENT_FUTURE_MAX) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 111 AS position, 'CREDIT_TO_INCOME_RATIO' AS column_name, count(CASE WHEN CREDIT_TO_INCOME_RATIO IS NOT NULL AND isfinite(CREDIT_TO_INCOME_RATIO) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 112 AS position, 'ANNUITY_TO_INCOME_RATIO' AS column_name, count(CASE WHEN ANNUITY_TO_INCOME_RATIO IS NOT NULL AND isfinite(ANNUITY_TO_INCOME_RATIO) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 113 AS position, 'CREDIT_TO_ANNUITY_RATIO' AS column_name, count(CASE WHEN CREDIT_TO_ANNUITY_RATIO IS NOT NULL AND isfinite(CREDIT_TO_ANNUITY_RATIO) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 114 AS position, 'DAYS_EMPLOYED_PERCENT' AS column_name, count(CASE WHEN DAYS_EMPLOYED_PERCENT IS NOT NULL AND isfinite(DAYS_EMPLOYED_PERCENT) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 115 AS position, 'INCOME_PER_CHILD' AS column_name, count(CASE WHEN INCOME_PER_CHILD IS NOT NULL AND isfinite(INCOME_PER_CHILD) THEN 1 END) AS non_null FROM wide
  UNION ALL SELECT 116 AS position, 'CREDIT_PER_CHILD' AS column_name, count(CASE WHEN CREDIT_PER_CHILD IS NOT NULL AND isfinite(CREDIT_PER_CHILD) THEN 1 END) AS non_null FROM wide
),
n AS (SELECT count(*) AS total FROM wide)
SELECT CAST(position AS INTEGER) AS position, column_name, CAST(non_null AS BIGINT) AS non_null, CAST(total AS BIGINT) AS total,
       (10 * non_null >= 7 * total OR column_name IN ('SK_ID_CURR', 'TARGET')) AS kept
FROM counts, n
