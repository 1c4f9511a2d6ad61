"""Declared schemas for the credit tables and readers that apply them.

Every reader casts by column name to the declared type and turns NaN into
NULL in floating columns, so that downstream aggregates treat NaN as a
missing value (in Spark NaN is an ordinary value that wins ``max`` and
poisons ``sum``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLAG_DOCUMENTS = ", ".join(f"FLAG_DOCUMENT_{i} BIGINT" for i in range(2, 22))

APPLICATIONS = (
    "SK_ID_CURR BIGINT, TARGET INT, NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, "
    "FLAG_OWN_CAR STRING, FLAG_OWN_REALTY STRING, CNT_CHILDREN BIGINT, "
    "AMT_INCOME_TOTAL DOUBLE, AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, "
    "NAME_TYPE_SUITE STRING, NAME_INCOME_TYPE STRING, NAME_EDUCATION_TYPE STRING, "
    "NAME_FAMILY_STATUS STRING, NAME_HOUSING_TYPE STRING, REGION_POPULATION_RELATIVE DOUBLE, "
    "DAYS_BIRTH BIGINT, DAYS_EMPLOYED BIGINT, DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH BIGINT, "
    "OWN_CAR_AGE DOUBLE, FLAG_MOBIL BIGINT, FLAG_EMP_PHONE BIGINT, FLAG_WORK_PHONE BIGINT, "
    "FLAG_CONT_MOBILE BIGINT, FLAG_PHONE BIGINT, FLAG_EMAIL BIGINT, OCCUPATION_TYPE STRING, "
    "CNT_FAM_MEMBERS DOUBLE, REGION_RATING_CLIENT BIGINT, REGION_RATING_CLIENT_W_CITY BIGINT, "
    "WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START BIGINT, "
    "REG_REGION_NOT_LIVE_REGION BIGINT, REG_REGION_NOT_WORK_REGION BIGINT, "
    "LIVE_REGION_NOT_WORK_REGION BIGINT, REG_CITY_NOT_LIVE_CITY BIGINT, "
    "REG_CITY_NOT_WORK_CITY BIGINT, LIVE_CITY_NOT_WORK_CITY BIGINT, ORGANIZATION_TYPE STRING, "
    "EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, APARTMENTS_AVG DOUBLE, "
    "COMMONAREA_AVG DOUBLE, TOTALAREA_MODE DOUBLE, EMERGENCYSTATE_MODE STRING, "
    "OBS_30_CNT_SOCIAL_CIRCLE DOUBLE, DEF_30_CNT_SOCIAL_CIRCLE DOUBLE, "
    "OBS_60_CNT_SOCIAL_CIRCLE DOUBLE, DEF_60_CNT_SOCIAL_CIRCLE DOUBLE, "
    "DAYS_LAST_PHONE_CHANGE DOUBLE, "
    + _FLAG_DOCUMENTS
    + ", AMT_REQ_CREDIT_BUREAU_HOUR DOUBLE, AMT_REQ_CREDIT_BUREAU_DAY DOUBLE, "
    "AMT_REQ_CREDIT_BUREAU_WEEK DOUBLE, AMT_REQ_CREDIT_BUREAU_MON DOUBLE, "
    "AMT_REQ_CREDIT_BUREAU_QRT DOUBLE, AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE"
)

BUREAU = (
    "SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING, "
    "DAYS_CREDIT BIGINT, CREDIT_DAY_OVERDUE BIGINT, DAYS_CREDIT_ENDDATE DOUBLE, "
    "DAYS_ENDDATE_FACT DOUBLE, AMT_CREDIT_SUM DOUBLE, AMT_CREDIT_SUM_DEBT DOUBLE, "
    "CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE BIGINT"
)

PREVIOUS_APPLICATIONS = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE, "
    "AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, AMT_GOODS_PRICE DOUBLE, "
    "WEEKDAY_APPR_PROCESS_START STRING, NAME_CONTRACT_STATUS STRING, DAYS_DECISION BIGINT, "
    "CNT_PAYMENT DOUBLE, DAYS_FIRST_DUE DOUBLE, DAYS_TERMINATION DOUBLE"
)

INSTALLMENTS = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE, "
    "NUM_INSTALMENT_NUMBER BIGINT, DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE, "
    "AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE"
)

CARD_BALANCES = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, AMT_BALANCE DOUBLE, "
    "AMT_CREDIT_LIMIT_ACTUAL DOUBLE, AMT_DRAWINGS_CURRENT DOUBLE, "
    "AMT_DRAWINGS_ATM_CURRENT DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT, SK_DPD_DEF BIGINT"
)

POS_BALANCES = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, CNT_INSTALMENT DOUBLE, "
    "CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT, SK_DPD_DEF BIGINT"
)

SCORE_REQUESTS = (
    "request_id STRING, received_at TIMESTAMP, submitted_at TIMESTAMP, channel STRING, body STRING"
)

SCORE_PARAMS = (
    "model_id STRING, position INT, feature STRING, center DOUBLE, scale DOUBLE, "
    "weight DOUBLE, bias DOUBLE"
)

SCHEMAS: dict[str, str] = {
    "applications": APPLICATIONS,
    "bureau": BUREAU,
    "previous_applications": PREVIOUS_APPLICATIONS,
    "installments": INSTALLMENTS,
    "card_balances": CARD_BALANCES,
    "pos_balances": POS_BALANCES,
    "score_requests": SCORE_REQUESTS,
    "score_params": SCORE_PARAMS,
}

# Tokens that a CSV export uses for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "#NA", "n/a", "<NA>")


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def nan_to_null(c: Column) -> Column:
    """NULL where the double is NaN, the value otherwise."""
    return F.nanvl(c, F.lit(None).cast("double"))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast each to its declared type and
    turn NaN into NULL in floating columns. Extra input columns are dropped;
    a missing declared column is an error. The projection is sent to the JVM
    as one list of SQL expressions."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    exprs = []
    for f in schema.fields:
        e = _quote(f.name)
        if have[f.name] != f.dataType:
            e = f"CAST({e} AS {f.dataType.simpleString()})"
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            e = f"nanvl({e}, CAST(NULL AS DOUBLE))"
        exprs.append(f"{e} AS {_quote(f.name)}")
    return df.selectExpr(*exprs)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` by its declared schema, NaN as NULL."""
    return conform(spark.read.parquet(table_path(base_dir, name)), schema_of(name))


def read_csv_table(spark: SparkSession, path: str, name: str, line_breaks: bool = True) -> DataFrame:
    """Read a CSV export with a header. Quoted fields may hold commas, doubled
    quotes and line breaks. With line breaks a file can't be read by several tasks;
    for very large files without any, turn ``line_breaks`` off. All fields are read as text so that a
    stray token cannot change a column's inferred type; the usual missing
    tokens become NULL and every column is then cast by name. A whole-number
    column may be written as ``-100.0``; a real fraction is an error."""
    raw = spark.read.csv(path, header=True, inferSchema=False, quote='"', escape='"', multiLine=line_breaks)
    tokens = [F.lit(t) for t in CSV_NULL_TOKENS]
    cleaned = raw.select(
        *[
            F.when(F.trim(F.col(f"`{c}`")).isin(*tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
            for c in raw.columns
        ]
    )
    whole = {}
    for f in schema_of(name):
        if isinstance(f.dataType, T.IntegralType) and f.name in cleaned.columns:
            number = F.col(f.name).cast("decimal(38,10)")
            fault = F.raise_error(F.concat(F.lit(f"{f.name} is not a whole number: "), F.col(f.name)))
            whole[f.name] = F.when(number != F.floor(number), fault.cast(f.dataType)).otherwise(number.cast(f.dataType))
    return conform(cleaned.withColumns(whole) if whole else cleaned, schema_of(name))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
