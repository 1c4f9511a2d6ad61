-- Dictionary codes of the text columns the 70% rule keeps: 0-based rank in code-point order.
WITH lv AS (
  SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS level FROM applications
  UNION ALL SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS level FROM applications
  UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS level FROM applications
  UNION ALL SELECT 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS level FROM applications
  UNION ALL SELECT 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS level FROM applications
  UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS level FROM applications
  UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS level FROM applications
  UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS level FROM applications
  UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS level FROM applications
  UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS level FROM applications
  UNION ALL SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS level FROM applications
  UNION ALL SELECT 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS level FROM applications
  UNION ALL SELECT 'EMERGENCYSTATE_MODE' AS column_name, EMERGENCYSTATE_MODE AS level FROM applications
),
kept AS (SELECT column_name FROM lv GROUP BY column_name HAVING 10 * count(level) >= 7 * count(*)),
g AS (
  SELECT column_name, level, count(*) AS n_rows FROM lv
  WHERE level IS NOT NULL AND column_name IN (SELECT column_name FROM kept)
  GROUP BY column_name, level
)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS code,
       CAST(n_rows AS BIGINT) AS n_rows
FROM g
