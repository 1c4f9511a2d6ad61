-- Request encoder and scaler fitted on applications: numeric columns, then one indicator per text level.
WITH nums AS (
  SELECT 1 AS pos, 'CNT_CHILDREN' AS feature, avg(CASE WHEN CNT_CHILDREN IS NULL OR isnan(CAST(CNT_CHILDREN AS DOUBLE)) THEN 0.0 ELSE CAST(CNT_CHILDREN AS DOUBLE) END) AS center, stddev_pop(CASE WHEN CNT_CHILDREN IS NULL OR isnan(CAST(CNT_CHILDREN AS DOUBLE)) THEN 0.0 ELSE CAST(CNT_CHILDREN AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 2 AS pos, 'AMT_INCOME_TOTAL' AS feature, avg(CASE WHEN AMT_INCOME_TOTAL IS NULL OR isnan(CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END) AS center, stddev_pop(CASE WHEN AMT_INCOME_TOTAL IS NULL OR isnan(CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 3 AS pos, 'AMT_CREDIT' AS feature, avg(CASE WHEN AMT_CREDIT IS NULL OR isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS center, stddev_pop(CASE WHEN AMT_CREDIT IS NULL OR isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 4 AS pos, 'AMT_ANNUITY' AS feature, avg(CASE WHEN AMT_ANNUITY IS NULL OR isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS center, stddev_pop(CASE WHEN AMT_ANNUITY IS NULL OR isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 5 AS pos, 'AMT_GOODS_PRICE' AS feature, avg(CASE WHEN AMT_GOODS_PRICE IS NULL OR isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN AMT_GOODS_PRICE IS NULL OR isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 6 AS pos, 'REGION_POPULATION_RELATIVE' AS feature, avg(CASE WHEN REGION_POPULATION_RELATIVE IS NULL OR isnan(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) THEN 0.0 ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN REGION_POPULATION_RELATIVE IS NULL OR isnan(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) THEN 0.0 ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 7 AS pos, 'DAYS_BIRTH' AS feature, avg(CASE WHEN DAYS_BIRTH IS NULL OR isnan(CAST(DAYS_BIRTH AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_BIRTH AS DOUBLE) END) AS center, stddev_pop(CASE WHEN DAYS_BIRTH IS NULL OR isnan(CAST(DAYS_BIRTH AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_BIRTH AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 8 AS pos, 'DAYS_EMPLOYED' AS feature, avg(CASE WHEN DAYS_EMPLOYED IS NULL OR isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) THEN 0.0 ELSE CASE WHEN DAYS_EMPLOYED = 365243 THEN 0.0 ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END END) AS center, stddev_pop(CASE WHEN DAYS_EMPLOYED IS NULL OR isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) THEN 0.0 ELSE CASE WHEN DAYS_EMPLOYED = 365243 THEN 0.0 ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END END) AS sd FROM applications
  UNION ALL SELECT 9 AS pos, 'DAYS_REGISTRATION' AS feature, avg(CASE WHEN DAYS_REGISTRATION IS NULL OR isnan(CAST(DAYS_REGISTRATION AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END) AS center, stddev_pop(CASE WHEN DAYS_REGISTRATION IS NULL OR isnan(CAST(DAYS_REGISTRATION AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 10 AS pos, 'DAYS_ID_PUBLISH' AS feature, avg(CASE WHEN DAYS_ID_PUBLISH IS NULL OR isnan(CAST(DAYS_ID_PUBLISH AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_ID_PUBLISH AS DOUBLE) END) AS center, stddev_pop(CASE WHEN DAYS_ID_PUBLISH IS NULL OR isnan(CAST(DAYS_ID_PUBLISH AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_ID_PUBLISH AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 11 AS pos, 'OWN_CAR_AGE' AS feature, avg(CASE WHEN OWN_CAR_AGE IS NULL OR isnan(CAST(OWN_CAR_AGE AS DOUBLE)) THEN 0.0 ELSE CAST(OWN_CAR_AGE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN OWN_CAR_AGE IS NULL OR isnan(CAST(OWN_CAR_AGE AS DOUBLE)) THEN 0.0 ELSE CAST(OWN_CAR_AGE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 12 AS pos, 'FLAG_MOBIL' AS feature, avg(CASE WHEN FLAG_MOBIL IS NULL OR isnan(CAST(FLAG_MOBIL AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_MOBIL AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_MOBIL IS NULL OR isnan(CAST(FLAG_MOBIL AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_MOBIL AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 13 AS pos, 'FLAG_EMP_PHONE' AS feature, avg(CASE WHEN FLAG_EMP_PHONE IS NULL OR isnan(CAST(FLAG_EMP_PHONE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_EMP_PHONE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_EMP_PHONE IS NULL OR isnan(CAST(FLAG_EMP_PHONE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_EMP_PHONE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 14 AS pos, 'FLAG_WORK_PHONE' AS feature, avg(CASE WHEN FLAG_WORK_PHONE IS NULL OR isnan(CAST(FLAG_WORK_PHONE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_WORK_PHONE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_WORK_PHONE IS NULL OR isnan(CAST(FLAG_WORK_PHONE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_WORK_PHONE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 15 AS pos, 'FLAG_CONT_MOBILE' AS feature, avg(CASE WHEN FLAG_CONT_MOBILE IS NULL OR isnan(CAST(FLAG_CONT_MOBILE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_CONT_MOBILE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_CONT_MOBILE IS NULL OR isnan(CAST(FLAG_CONT_MOBILE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_CONT_MOBILE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 16 AS pos, 'FLAG_PHONE' AS feature, avg(CASE WHEN FLAG_PHONE IS NULL OR isnan(CAST(FLAG_PHONE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_PHONE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_PHONE IS NULL OR isnan(CAST(FLAG_PHONE AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_PHONE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 17 AS pos, 'FLAG_EMAIL' AS feature, avg(CASE WHEN FLAG_EMAIL IS NULL OR isnan(CAST(FLAG_EMAIL AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_EMAIL AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_EMAIL IS NULL OR isnan(CAST(FLAG_EMAIL AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_EMAIL AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 18 AS pos, 'CNT_FAM_MEMBERS' AS feature, avg(CASE WHEN CNT_FAM_MEMBERS IS NULL OR isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN 0.0 ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END) AS center, stddev_pop(CASE WHEN CNT_FAM_MEMBERS IS NULL OR isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN 0.0 ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 19 AS pos, 'REGION_RATING_CLIENT' AS feature, avg(CASE WHEN REGION_RATING_CLIENT IS NULL OR isnan(CAST(REGION_RATING_CLIENT AS DOUBLE)) THEN 0.0 ELSE CAST(REGION_RATING_CLIENT AS DOUBLE) END) AS center, stddev_pop(CASE WHEN REGION_RATING_CLIENT IS NULL OR isnan(CAST(REGION_RATING_CLIENT AS DOUBLE)) THEN 0.0 ELSE CAST(REGION_RATING_CLIENT AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 20 AS pos, 'REGION_RATING_CLIENT_W_CITY' AS feature, avg(CASE WHEN REGION_RATING_CLIENT_W_CITY IS NULL OR isnan(CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) END) AS center, stddev_pop(CASE WHEN REGION_RATING_CLIENT_W_CITY IS NULL OR isnan(CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 21 AS pos, 'HOUR_APPR_PROCESS_START' AS feature, avg(CASE WHEN HOUR_APPR_PROCESS_START IS NULL OR isnan(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) THEN 0.0 ELSE CAST(HOUR_APPR_PROCESS_START AS DOUBLE) END) AS center, stddev_pop(CASE WHEN HOUR_APPR_PROCESS_START IS NULL OR isnan(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) THEN 0.0 ELSE CAST(HOUR_APPR_PROCESS_START AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 22 AS pos, 'REG_REGION_NOT_LIVE_REGION' AS feature, avg(CASE WHEN REG_REGION_NOT_LIVE_REGION IS NULL OR isnan(CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE)) THEN 0.0 ELSE CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE) END) AS center, stddev_pop(CASE WHEN REG_REGION_NOT_LIVE_REGION IS NULL OR isnan(CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE)) THEN 0.0 ELSE CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 23 AS pos, 'REG_REGION_NOT_WORK_REGION' AS feature, avg(CASE WHEN REG_REGION_NOT_WORK_REGION IS NULL OR isnan(CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE)) THEN 0.0 ELSE CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE) END) AS center, stddev_pop(CASE WHEN REG_REGION_NOT_WORK_REGION IS NULL OR isnan(CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE)) THEN 0.0 ELSE CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 24 AS pos, 'LIVE_REGION_NOT_WORK_REGION' AS feature, avg(CASE WHEN LIVE_REGION_NOT_WORK_REGION IS NULL OR isnan(CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE)) THEN 0.0 ELSE CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE) END) AS center, stddev_pop(CASE WHEN LIVE_REGION_NOT_WORK_REGION IS NULL OR isnan(CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE)) THEN 0.0 ELSE CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 25 AS pos, 'REG_CITY_NOT_LIVE_CITY' AS feature, avg(CASE WHEN REG_CITY_NOT_LIVE_CITY IS NULL OR isnan(CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE) END) AS center, stddev_pop(CASE WHEN REG_CITY_NOT_LIVE_CITY IS NULL OR isnan(CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 26 AS pos, 'REG_CITY_NOT_WORK_CITY' AS feature, avg(CASE WHEN REG_CITY_NOT_WORK_CITY IS NULL OR isnan(CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE) END) AS center, stddev_pop(CASE WHEN REG_CITY_NOT_WORK_CITY IS NULL OR isnan(CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 27 AS pos, 'LIVE_CITY_NOT_WORK_CITY' AS feature, avg(CASE WHEN LIVE_CITY_NOT_WORK_CITY IS NULL OR isnan(CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE) END) AS center, stddev_pop(CASE WHEN LIVE_CITY_NOT_WORK_CITY IS NULL OR isnan(CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE)) THEN 0.0 ELSE CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 28 AS pos, 'EXT_SOURCE_1' AS feature, avg(CASE WHEN EXT_SOURCE_1 IS NULL OR isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN 0.0 ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN EXT_SOURCE_1 IS NULL OR isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN 0.0 ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 29 AS pos, 'EXT_SOURCE_2' AS feature, avg(CASE WHEN EXT_SOURCE_2 IS NULL OR isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN 0.0 ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN EXT_SOURCE_2 IS NULL OR isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN 0.0 ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 30 AS pos, 'EXT_SOURCE_3' AS feature, avg(CASE WHEN EXT_SOURCE_3 IS NULL OR isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN 0.0 ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN EXT_SOURCE_3 IS NULL OR isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN 0.0 ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 31 AS pos, 'APARTMENTS_AVG' AS feature, avg(CASE WHEN APARTMENTS_AVG IS NULL OR isnan(CAST(APARTMENTS_AVG AS DOUBLE)) THEN 0.0 ELSE CAST(APARTMENTS_AVG AS DOUBLE) END) AS center, stddev_pop(CASE WHEN APARTMENTS_AVG IS NULL OR isnan(CAST(APARTMENTS_AVG AS DOUBLE)) THEN 0.0 ELSE CAST(APARTMENTS_AVG AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 32 AS pos, 'COMMONAREA_AVG' AS feature, avg(CASE WHEN COMMONAREA_AVG IS NULL OR isnan(CAST(COMMONAREA_AVG AS DOUBLE)) THEN 0.0 ELSE CAST(COMMONAREA_AVG AS DOUBLE) END) AS center, stddev_pop(CASE WHEN COMMONAREA_AVG IS NULL OR isnan(CAST(COMMONAREA_AVG AS DOUBLE)) THEN 0.0 ELSE CAST(COMMONAREA_AVG AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 33 AS pos, 'TOTALAREA_MODE' AS feature, avg(CASE WHEN TOTALAREA_MODE IS NULL OR isnan(CAST(TOTALAREA_MODE AS DOUBLE)) THEN 0.0 ELSE CAST(TOTALAREA_MODE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN TOTALAREA_MODE IS NULL OR isnan(CAST(TOTALAREA_MODE AS DOUBLE)) THEN 0.0 ELSE CAST(TOTALAREA_MODE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 34 AS pos, 'OBS_30_CNT_SOCIAL_CIRCLE' AS feature, avg(CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 35 AS pos, 'DEF_30_CNT_SOCIAL_CIRCLE' AS feature, avg(CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 36 AS pos, 'OBS_60_CNT_SOCIAL_CIRCLE' AS feature, avg(CASE WHEN OBS_60_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN OBS_60_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 37 AS pos, 'DEF_60_CNT_SOCIAL_CIRCLE' AS feature, avg(CASE WHEN DEF_60_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN DEF_60_CNT_SOCIAL_CIRCLE IS NULL OR isnan(CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN 0.0 ELSE CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 38 AS pos, 'DAYS_LAST_PHONE_CHANGE' AS feature, avg(CASE WHEN DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END) AS center, stddev_pop(CASE WHEN DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) THEN 0.0 ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 39 AS pos, 'FLAG_DOCUMENT_2' AS feature, avg(CASE WHEN FLAG_DOCUMENT_2 IS NULL OR isnan(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_2 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_2 IS NULL OR isnan(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_2 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 40 AS pos, 'FLAG_DOCUMENT_3' AS feature, avg(CASE WHEN FLAG_DOCUMENT_3 IS NULL OR isnan(CAST(FLAG_DOCUMENT_3 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_3 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_3 IS NULL OR isnan(CAST(FLAG_DOCUMENT_3 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_3 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 41 AS pos, 'FLAG_DOCUMENT_4' AS feature, avg(CASE WHEN FLAG_DOCUMENT_4 IS NULL OR isnan(CAST(FLAG_DOCUMENT_4 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_4 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_4 IS NULL OR isnan(CAST(FLAG_DOCUMENT_4 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_4 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 42 AS pos, 'FLAG_DOCUMENT_5' AS feature, avg(CASE WHEN FLAG_DOCUMENT_5 IS NULL OR isnan(CAST(FLAG_DOCUMENT_5 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_5 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_5 IS NULL OR isnan(CAST(FLAG_DOCUMENT_5 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_5 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 43 AS pos, 'FLAG_DOCUMENT_6' AS feature, avg(CASE WHEN FLAG_DOCUMENT_6 IS NULL OR isnan(CAST(FLAG_DOCUMENT_6 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_6 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_6 IS NULL OR isnan(CAST(FLAG_DOCUMENT_6 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_6 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 44 AS pos, 'FLAG_DOCUMENT_7' AS feature, avg(CASE WHEN FLAG_DOCUMENT_7 IS NULL OR isnan(CAST(FLAG_DOCUMENT_7 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_7 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_7 IS NULL OR isnan(CAST(FLAG_DOCUMENT_7 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_7 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 45 AS pos, 'FLAG_DOCUMENT_8' AS feature, avg(CASE WHEN FLAG_DOCUMENT_8 IS NULL OR isnan(CAST(FLAG_DOCUMENT_8 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_8 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_8 IS NULL OR isnan(CAST(FLAG_DOCUMENT_8 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_8 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 46 AS pos, 'FLAG_DOCUMENT_9' AS feature, avg(CASE WHEN FLAG_DOCUMENT_9 IS NULL OR isnan(CAST(FLAG_DOCUMENT_9 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_9 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_9 IS NULL OR isnan(CAST(FLAG_DOCUMENT_9 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_9 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 47 AS pos, 'FLAG_DOCUMENT_10' AS feature, avg(CASE WHEN FLAG_DOCUMENT_10 IS NULL OR isnan(CAST(FLAG_DOCUMENT_10 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_10 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_10 IS NULL OR isnan(CAST(FLAG_DOCUMENT_10 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_10 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 48 AS pos, 'FLAG_DOCUMENT_11' AS feature, avg(CASE WHEN FLAG_DOCUMENT_11 IS NULL OR isnan(CAST(FLAG_DOCUMENT_11 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_11 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_11 IS NULL OR isnan(CAST(FLAG_DOCUMENT_11 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_11 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 49 AS pos, 'FLAG_DOCUMENT_12' AS feature, avg(CASE WHEN FLAG_DOCUMENT_12 IS NULL OR isnan(CAST(FLAG_DOCUMENT_12 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_12 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_12 IS NULL OR isnan(CAST(FLAG_DOCUMENT_12 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_12 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 50 AS pos, 'FLAG_DOCUMENT_13' AS feature, avg(CASE WHEN FLAG_DOCUMENT_13 IS NULL OR isnan(CAST(FLAG_DOCUMENT_13 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_13 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_13 IS NULL OR isnan(CAST(FLAG_DOCUMENT_13 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_13 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 51 AS pos, 'FLAG_DOCUMENT_14' AS feature, avg(CASE WHEN FLAG_DOCUMENT_14 IS NULL OR isnan(CAST(FLAG_DOCUMENT_14 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_14 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_14 IS NULL OR isnan(CAST(FLAG_DOCUMENT_14 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_14 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 52 AS pos, 'FLAG_DOCUMENT_15' AS feature, avg(CASE WHEN FLAG_DOCUMENT_15 IS NULL OR isnan(CAST(FLAG_DOCUMENT_15 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_15 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_15 IS NULL OR isnan(CAST(FLAG_DOCUMENT_15 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_15 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 53 AS pos, 'FLAG_DOCUMENT_16' AS feature, avg(CASE WHEN FLAG_DOCUMENT_16 IS NULL OR isnan(CAST(FLAG_DOCUMENT_16 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_16 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_16 IS NULL OR isnan(CAST(FLAG_DOCUMENT_16 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_16 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 54 AS pos, 'FLAG_DOCUMENT_17' AS feature, avg(CASE WHEN FLAG_DOCUMENT_17 IS NULL OR isnan(CAST(FLAG_DOCUMENT_17 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_17 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_17 IS NULL OR isnan(CAST(FLAG_DOCUMENT_17 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_17 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 55 AS pos, 'FLAG_DOCUMENT_18' AS feature, avg(CASE WHEN FLAG_DOCUMENT_18 IS NULL OR isnan(CAST(FLAG_DOCUMENT_18 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_18 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_18 IS NULL OR isnan(CAST(FLAG_DOCUMENT_18 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_18 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 56 AS pos, 'FLAG_DOCUMENT_19' AS feature, avg(CASE WHEN FLAG_DOCUMENT_19 IS NULL OR isnan(CAST(FLAG_DOCUMENT_19 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_19 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_19 IS NULL OR isnan(CAST(FLAG_DOCUMENT_19 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_19 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 57 AS pos, 'FLAG_DOCUMENT_20' AS feature, avg(CASE WHEN FLAG_DOCUMENT_20 IS NULL OR isnan(CAST(FLAG_DOCUMENT_20 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_20 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_20 IS NULL OR isnan(CAST(FLAG_DOCUMENT_20 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_20 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 58 AS pos, 'FLAG_DOCUMENT_21' AS feature, avg(CASE WHEN FLAG_DOCUMENT_21 IS NULL OR isnan(CAST(FLAG_DOCUMENT_21 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_21 AS DOUBLE) END) AS center, stddev_pop(CASE WHEN FLAG_DOCUMENT_21 IS NULL OR isnan(CAST(FLAG_DOCUMENT_21 AS DOUBLE)) THEN 0.0 ELSE CAST(FLAG_DOCUMENT_21 AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 59 AS pos, 'AMT_REQ_CREDIT_BUREAU_HOUR' AS feature, avg(CASE WHEN AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE) END) AS center, stddev_pop(CASE WHEN AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 60 AS pos, 'AMT_REQ_CREDIT_BUREAU_DAY' AS feature, avg(CASE WHEN AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE) END) AS center, stddev_pop(CASE WHEN AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 61 AS pos, 'AMT_REQ_CREDIT_BUREAU_WEEK' AS feature, avg(CASE WHEN AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE) END) AS center, stddev_pop(CASE WHEN AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 62 AS pos, 'AMT_REQ_CREDIT_BUREAU_MON' AS feature, avg(CASE WHEN AMT_REQ_CREDIT_BUREAU_MON IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE) END) AS center, stddev_pop(CASE WHEN AMT_REQ_CREDIT_BUREAU_MON IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 63 AS pos, 'AMT_REQ_CREDIT_BUREAU_QRT' AS feature, avg(CASE WHEN AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE) END) AS center, stddev_pop(CASE WHEN AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE) END) AS sd FROM applications
  UNION ALL SELECT 64 AS pos, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS feature, avg(CASE WHEN AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END) AS center, stddev_pop(CASE WHEN AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN 0.0 ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END) AS sd FROM applications
),
n AS (SELECT count(*) AS total FROM applications),
lv AS (
  SELECT 0 AS col_pos, 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS level FROM applications
  UNION ALL SELECT 1 AS col_pos, 'CODE_GENDER' AS column_name, CODE_GENDER AS level FROM applications
  UNION ALL SELECT 2 AS col_pos, 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS level FROM applications
  UNION ALL SELECT 3 AS col_pos, 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS level FROM applications
  UNION ALL SELECT 4 AS col_pos, 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS level FROM applications
  UNION ALL SELECT 5 AS col_pos, 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS level FROM applications
  UNION ALL SELECT 6 AS col_pos, 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS level FROM applications
  UNION ALL SELECT 7 AS col_pos, 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS level FROM applications
  UNION ALL SELECT 8 AS col_pos, 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS level FROM applications
  UNION ALL SELECT 9 AS col_pos, 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS level FROM applications
  UNION ALL SELECT 10 AS col_pos, 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS level FROM applications
  UNION ALL SELECT 11 AS col_pos, 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS level FROM applications
  UNION ALL SELECT 12 AS col_pos, 'EMERGENCYSTATE_MODE' AS column_name, EMERGENCYSTATE_MODE AS level FROM applications
),
levels AS (
  SELECT col_pos, column_name, level, count(*) AS k FROM lv WHERE level IS NOT NULL GROUP BY col_pos, column_name, level
),
ind AS (
  SELECT 64 + row_number() OVER (ORDER BY col_pos, level) AS pos,
         column_name || '_' || level AS feature,
         k * 1.0 / total AS center,
         sqrt((k * 1.0 / total) * (1.0 - k * 1.0 / total)) AS sd
  FROM levels, n
)
SELECT CAST(pos AS INTEGER) AS position, feature, center,
       CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END AS scale
FROM (SELECT * FROM nums UNION ALL SELECT * FROM ind)
