-- Applications scored as requests with stored model m_v2: z = bias + sum(w * (x - center) / scale).
WITH a AS (SELECT *, row_number() OVER () AS rid FROM applications),
p AS (SELECT feature, center, scale, weight, bias FROM score_params WHERE model_id = 'm_v2'),
base AS (SELECT max(bias) + sum(weight * (0.0 - center) / scale) AS z0 FROM p),
feats AS (
  SELECT rid, 'SK_ID_CURR' AS feature, CASE WHEN SK_ID_CURR IS NULL OR isnan(CAST(SK_ID_CURR AS DOUBLE)) THEN 0.0 ELSE CAST(SK_ID_CURR AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'CNT_CHILDREN' AS feature, CASE WHEN CNT_CHILDREN IS NULL OR isnan(CAST(CNT_CHILDREN AS DOUBLE)) THEN 0.0 ELSE CAST(CNT_CHILDREN AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'AMT_INCOME_TOTAL' AS feature, CASE WHEN AMT_INCOME_TOTAL IS NULL OR isnan(CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'AMT_CREDIT' AS feature, CASE WHEN AMT_CREDIT IS NULL OR isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_CREDIT AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'AMT_ANNUITY' AS feature, CASE WHEN AMT_ANNUITY IS NULL OR isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_ANNUITY AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'AMT_GOODS_PRICE' AS feature, CASE WHEN AMT_GOODS_PRICE IS NULL OR isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'REGION_POPULATION_RELATIVE' AS feature, CASE WHEN REGION_POPULATION_RELATIVE IS NULL OR isnan(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) THEN 0.0 ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'DAYS_BIRTH' AS feature, CASE WHEN DAYS_BIRTH IS NULL OR isnan(CAST(DAYS_BIRTH AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_BIRTH AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'DAYS_EMPLOYED' AS feature, CASE WHEN DAYS_EMPLOYED IS NULL OR isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) THEN 0.0 ELSE CASE WHEN DAYS_EMPLOYED = 365243 THEN 0.0 ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END END AS x FROM a
  UNION ALL SELECT rid, 'DAYS_REGISTRATION' AS feature, CASE WHEN DAYS_REGISTRATION IS NULL OR isnan(CAST(DAYS_REGISTRATION AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'DAYS_ID_PUBLISH' AS feature, CASE WHEN DAYS_ID_PUBLISH IS NULL OR isnan(CAST(DAYS_ID_PUBLISH AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_ID_PUBLISH AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'OWN_CAR_AGE' AS feature, CASE WHEN OWN_CAR_AGE IS NULL OR isnan(CAST(OWN_CAR_AGE AS DOUBLE)) THEN 0.0 ELSE CAST(OWN_CAR_AGE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_MOBIL' AS feature, CASE WHEN FLAG_MOBIL IS NULL OR isnan(CAST(FLAG_MOBIL AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_MOBIL AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_EMP_PHONE' AS feature, CASE WHEN FLAG_EMP_PHONE IS NULL OR isnan(CAST(FLAG_EMP_PHONE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_EMP_PHONE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_WORK_PHONE' AS feature, CASE WHEN FLAG_WORK_PHONE IS NULL OR isnan(CAST(FLAG_WORK_PHONE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_WORK_PHONE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_CONT_MOBILE' AS feature, CASE WHEN FLAG_CONT_MOBILE IS NULL OR isnan(CAST(FLAG_CONT_MOBILE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_CONT_MOBILE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_PHONE' AS feature, CASE WHEN FLAG_PHONE IS NULL OR isnan(CAST(FLAG_PHONE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_PHONE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_EMAIL' AS feature, CASE WHEN FLAG_EMAIL IS NULL OR isnan(CAST(FLAG_EMAIL AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_EMAIL AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'CNT_FAM_MEMBERS' AS feature, CASE WHEN CNT_FAM_MEMBERS IS NULL OR isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN 0.0 ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'REGION_RATING_CLIENT' AS feature, CASE WHEN REGION_RATING_CLIENT IS NULL OR isnan(CAST(REGION_RATING_CLIENT AS DOUBLE)) THEN 0.0 ELSE CAST(REGION_RATING_CLIENT AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'REGION_RATING_CLIENT_W_CITY' AS feature, CASE WHEN REGION_RATING_CLIENT_W_CITY IS NULL OR isnan(CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'HOUR_APPR_PROCESS_START' AS feature, CASE WHEN HOUR_APPR_PROCESS_START IS NULL OR isnan(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) THEN 0.0 ELSE CAST(HOUR_APPR_PROCESS_START AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'REG_REGION_NOT_LIVE_REGION' AS feature, CASE WHEN REG_REGION_NOT_LIVE_REGION IS NULL OR isnan(CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE)) THEN 0.0 ELSE CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'REG_REGION_NOT_WORK_REGION' AS feature, CASE WHEN REG_REGION_NOT_WORK_REGION IS NULL OR isnan(CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE)) THEN 0.0 ELSE CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'LIVE_REGION_NOT_WORK_REGION' AS feature, CASE WHEN LIVE_REGION_NOT_WORK_REGION IS NULL OR isnan(CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE)) THEN 0.0 ELSE CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'REG_CITY_NOT_LIVE_CITY' AS feature, CASE WHEN REG_CITY_NOT_LIVE_CITY IS NULL OR isnan(CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'REG_CITY_NOT_WORK_CITY' AS feature, CASE WHEN REG_CITY_NOT_WORK_CITY IS NULL OR isnan(CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'LIVE_CITY_NOT_WORK_CITY' AS feature, CASE WHEN LIVE_CITY_NOT_WORK_CITY IS NULL OR isnan(CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'EXT_SOURCE_1' AS feature, CASE WHEN EXT_SOURCE_1 IS NULL OR isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN 0.0 ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'EXT_SOURCE_2' AS feature, CASE WHEN EXT_SOURCE_2 IS NULL OR isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN 0.0 ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'EXT_SOURCE_3' AS feature, CASE WHEN EXT_SOURCE_3 IS NULL OR isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN 0.0 ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'APARTMENTS_AVG' AS feature, CASE WHEN APARTMENTS_AVG IS NULL OR isnan(CAST(APARTMENTS_AVG AS DOUBLE)) THEN 0.0 ELSE CAST(APARTMENTS_AVG AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'COMMONAREA_AVG' AS feature, CASE WHEN COMMONAREA_AVG IS NULL OR isnan(CAST(COMMONAREA_AVG AS DOUBLE)) THEN 0.0 ELSE CAST(COMMONAREA_AVG AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'TOTALAREA_MODE' AS feature, CASE WHEN TOTALAREA_MODE IS NULL OR isnan(CAST(TOTALAREA_MODE AS DOUBLE)) THEN 0.0 ELSE CAST(TOTALAREA_MODE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'OBS_30_CNT_SOCIAL_CIRCLE' AS feature, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'DEF_30_CNT_SOCIAL_CIRCLE' AS feature, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'OBS_60_CNT_SOCIAL_CIRCLE' AS feature, CASE WHEN OBS_60_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'DEF_60_CNT_SOCIAL_CIRCLE' AS feature, CASE WHEN DEF_60_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'DAYS_LAST_PHONE_CHANGE' AS feature, CASE WHEN DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_2' AS feature, CASE WHEN FLAG_DOCUMENT_2 IS NULL OR isnan(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_2 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_3' AS feature, CASE WHEN FLAG_DOCUMENT_3 IS NULL OR isnan(CAST(FLAG_DOCUMENT_3 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_3 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_4' AS feature, CASE WHEN FLAG_DOCUMENT_4 IS NULL OR isnan(CAST(FLAG_DOCUMENT_4 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_4 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_5' AS feature, CASE WHEN FLAG_DOCUMENT_5 IS NULL OR isnan(CAST(FLAG_DOCUMENT_5 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_5 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_6' AS feature, CASE WHEN FLAG_DOCUMENT_6 IS NULL OR isnan(CAST(FLAG_DOCUMENT_6 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_6 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_7' AS feature, CASE WHEN FLAG_DOCUMENT_7 IS NULL OR isnan(CAST(FLAG_DOCUMENT_7 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_7 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_8' AS feature, CASE WHEN FLAG_DOCUMENT_8 IS NULL OR isnan(CAST(FLAG_DOCUMENT_8 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_8 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_9' AS feature, CASE WHEN FLAG_DOCUMENT_9 IS NULL OR isnan(CAST(FLAG_DOCUMENT_9 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_9 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_10' AS feature, CASE WHEN FLAG_DOCUMENT_10 IS NULL OR isnan(CAST(FLAG_DOCUMENT_10 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_10 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_11' AS feature, CASE WHEN FLAG_DOCUMENT_11 IS NULL OR isnan(CAST(FLAG_DOCUMENT_11 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_11 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_12' AS feature, CASE WHEN FLAG_DOCUMENT_12 IS NULL OR isnan(CAST(FLAG_DOCUMENT_12 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_12 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_13' AS feature, CASE WHEN FLAG_DOCUMENT_13 IS NULL OR isnan(CAST(FLAG_DOCUMENT_13 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_13 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_14' AS feature, CASE WHEN FLAG_DOCUMENT_14 IS NULL OR isnan(CAST(FLAG_DOCUMENT_14 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_14 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_15' AS feature, CASE WHEN FLAG_DOCUMENT_15 IS NULL OR isnan(CAST(FLAG_DOCUMENT_15 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_15 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_16' AS feature, CASE WHEN FLAG_DOCUMENT_16 IS NULL OR isnan(CAST(FLAG_DOCUMENT_16 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_16 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_17' AS feature, CASE WHEN FLAG_DOCUMENT_17 IS NULL OR isnan(CAST(FLAG_DOCUMENT_17 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_17 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_18' AS feature, CASE WHEN FLAG_DOCUMENT_18 IS NULL OR isnan(CAST(FLAG_DOCUMENT_18 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_18 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_19' AS feature, CASE WHEN FLAG_DOCUMENT_19 IS NULL OR isnan(CAST(FLAG_DOCUMENT_19 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_19 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_20' AS feature, CASE WHEN FLAG_DOCUMENT_20 IS NULL OR isnan(CAST(FLAG_DOCUMENT_20 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_20 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'FLAG_DOCUMENT_21' AS feature, CASE WHEN FLAG_DOCUMENT_21 IS NULL OR isnan(CAST(FLAG_DOCUMENT_21 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_21 AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'AMT_REQ_CREDIT_BUREAU_HOUR' AS feature, CASE WHEN AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'AMT_REQ_CREDIT_BUREAU_DAY' AS feature, CASE WHEN AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'AMT_REQ_CREDIT_BUREAU_WEEK' AS feature, CASE WHEN AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'AMT_REQ_CREDIT_BUREAU_MON' AS feature, CASE WHEN AMT_REQ_CREDIT_BUREAU_MON IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'AMT_REQ_CREDIT_BUREAU_QRT' AS feature, CASE WHEN AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS feature, CASE WHEN AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END AS x FROM a
  UNION ALL SELECT rid, 'NAME_CONTRACT_TYPE_' || NAME_CONTRACT_TYPE AS feature, 1.0 AS x FROM a WHERE NAME_CONTRACT_TYPE IS NOT NULL
  UNION ALL SELECT rid, 'CODE_GENDER_' || CODE_GENDER AS feature, 1.0 AS x FROM a WHERE CODE_GENDER IS NOT NULL
  UNION ALL SELECT rid, 'FLAG_OWN_CAR_' || FLAG_OWN_CAR AS feature, 1.0 AS x FROM a WHERE FLAG_OWN_CAR IS NOT NULL
  UNION ALL SELECT rid, 'FLAG_OWN_REALTY_' || FLAG_OWN_REALTY AS feature, 1.0 AS x FROM a WHERE FLAG_OWN_REALTY IS NOT NULL
  UNION ALL SELECT rid, 'NAME_TYPE_SUITE_' || NAME_TYPE_SUITE AS feature, 1.0 AS x FROM a WHERE NAME_TYPE_SUITE IS NOT NULL
  UNION ALL SELECT rid, 'NAME_INCOME_TYPE_' || NAME_INCOME_TYPE AS feature, 1.0 AS x FROM a WHERE NAME_INCOME_TYPE IS NOT NULL
  UNION ALL SELECT rid, 'NAME_EDUCATION_TYPE_' || NAME_EDUCATION_TYPE AS feature, 1.0 AS x FROM a WHERE NAME_EDUCATION_TYPE IS NOT NULL
  UNION ALL SELECT rid, 'NAME_FAMILY_STATUS_' || NAME_FAMILY_STATUS AS feature, 1.0 AS x FROM a WHERE NAME_FAMILY_STATUS IS NOT NULL
  UNION ALL SELECT rid, 'NAME_HOUSING_TYPE_' || NAME_HOUSING_TYPE AS feature, 1.0 AS x FROM a WHERE NAME_HOUSING_TYPE IS NOT NULL
  UNION ALL SELECT rid, 'OCCUPATION_TYPE_' || OCCUPATION_TYPE AS feature, 1.0 AS x FROM a WHERE OCCUPATION_TYPE IS NOT NULL
  UNION ALL SELECT rid, 'WEEKDAY_APPR_PROCESS_START_' || WEEKDAY_APPR_PROCESS_START AS feature, 1.0 AS x FROM a WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
  UNION ALL SELECT rid, 'ORGANIZATION_TYPE_' || ORGANIZATION_TYPE AS feature, 1.0 AS x FROM a WHERE ORGANIZATION_TYPE IS NOT NULL
  UNION ALL SELECT rid, 'EMERGENCYSTATE_MODE_' || EMERGENCYSTATE_MODE AS feature, 1.0 AS x FROM a WHERE EMERGENCYSTATE_MODE IS NOT NULL
),
contrib AS (
  SELECT f.rid, sum(p.weight * f.x / p.scale) AS s FROM feats f JOIN p ON f.feature = p.feature GROUP BY f.rid
)
SELECT a.SK_ID_CURR, 1.0 / (1.0 + exp(-(base.z0 + coalesce(c.s, 0.0)))) AS default_probability
FROM a CROSS JOIN base LEFT JOIN contrib c ON a.rid = c.rid
