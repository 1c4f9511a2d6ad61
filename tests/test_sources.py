import json
import os

from riskfold.sources.manifest import read_manifest, read_name_list, write_manifest
from riskfold.sources.tables import read_csv_table, schema_of


def test_csv_reader_nulls_tokens_and_casts_by_name(spark, tmp_folder):
    path = os.path.join(tmp_folder, "bureau.csv")
    # Made-up bureau rows: columns out of declared order, NA tokens and an extra column.
    header = "SK_ID_BUREAU,SK_ID_CURR,EXTRA,CREDIT_ACTIVE,CREDIT_CURRENCY,DAYS_CREDIT,CREDIT_DAY_OVERDUE,DAYS_CREDIT_ENDDATE,DAYS_ENDDATE_FACT,AMT_CREDIT_SUM,AMT_CREDIT_SUM_DEBT,CREDIT_TYPE,DAYS_CREDIT_UPDATE"
    rows = [
        "10,1,z,Active,currency 1,-100,0,20.5,NA,1000.0,NaN,Consumer credit,-3",
        "11,2,z,Closed,currency 1,-200,0,,N/A,500,250.5,Car loan,-7",
    ]
    with open(path, "w") as f:
        f.write("\n".join([header] + rows) + "\n")
    df = read_csv_table(spark, path, "bureau")
    assert df.columns[:2] == ["SK_ID_CURR", "SK_ID_BUREAU"] and "EXTRA" not in df.columns
    out = {r.SK_ID_BUREAU: r for r in df.collect()}
    assert out[10].SK_ID_CURR == 1 and out[10].DAYS_CREDIT == -100
    assert out[10].DAYS_ENDDATE_FACT is None and out[10].AMT_CREDIT_SUM_DEBT is None
    assert out[11].DAYS_CREDIT_ENDDATE is None and out[11].AMT_CREDIT_SUM == 500.0
    assert dict(df.dtypes)["DAYS_CREDIT"] == "bigint" and dict(df.dtypes)["AMT_CREDIT_SUM"] == "double"


def test_manifest_round_trip(spark, tmp_folder):
    names = ["NAME_CONTRACT_TYPE", "AMT_CREDIT", "CREDIT_PER_CHILD"]
    write_manifest(spark, names, f"{tmp_folder}/manifest")
    assert read_manifest(spark, f"{tmp_folder}/manifest") == names
    bare = os.path.join(tmp_folder, "columns.json")
    with open(bare, "w") as f:
        json.dump(names, f)
    assert read_name_list(spark, bare) == names


def test_csv_fields_with_quotes_and_line_breaks(spark, tmp_folder):
    """The export is made up for the test, in the way that spreadsheets write it."""
    names = [f.name for f in schema_of("bureau")]
    values = {"SK_ID_CURR": "7", "CREDIT_TYPE": '"a ""b"", c"', "CREDIT_ACTIVE": '"two\nlines"', "AMT_CREDIT_SUM": "1.5", "DAYS_CREDIT_UPDATE": "-3"}
    with open(f"{tmp_folder}/bureau.csv", "w") as f:
        f.write(",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n")
    r = read_csv_table(spark, f"{tmp_folder}/bureau.csv", "bureau").collect()
    assert [(x.SK_ID_CURR, x.CREDIT_TYPE, x.CREDIT_ACTIVE, x.AMT_CREDIT_SUM, x.DAYS_CREDIT_UPDATE) for x in r] == [
        (7, 'a "b", c', "two\nlines", 1.5, -3)
    ]
