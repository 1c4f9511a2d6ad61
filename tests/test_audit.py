"""Audit counts against plain Python, on tables that the test soils itself."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskfold.plans import audit
from riskfold.plans.features import TRAINING_TABLES
from riskfold.sources.tables import read_table


@pytest.fixture(scope="module")
def soiled(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("soiled"))
    for name in TRAINING_TABLES:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        some = table.limit(7)
        column = "DAYS_CREDIT" if name == "bureau" else "AMT_CREDIT" if name != "installments" else "AMT_PAYMENT"
        changed = some.withColumn(column, some[column] + 1) if column in table.columns else some
        nobody = some.limit(2).withColumn("SK_ID_CURR", F.lit(-5 if name == "bureau" else None).cast("long"))
        table.union(some).union(changed).union(nobody).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_counts_equal_plain_python(spark, soiled):
    applicants = {r.SK_ID_CURR for r in read_table(spark, soiled, "applications").collect()} - {None}
    found = {r.table_name: tuple(r)[1:] for r in audit.audit_input_tables(spark, soiled).collect()}
    assert set(found) == set(TRAINING_TABLES)
    for name in TRAINING_TABLES:
        rows = [tuple(r) for r in read_table(spark, soiled, name).collect()]
        columns = read_table(spark, soiled, name).columns
        ids = [r[columns.index("SK_ID_CURR")] for r in rows]
        conflicts = None
        if name in audit.RECORD_IDS:
            records = defaultdict(set)
            for r in rows:
                records[r[columns.index(audit.RECORD_IDS[name])]].add(r)
            conflicts = sum(len(x) > 1 for i, x in records.items() if i is not None)
        repeated = sum(n - 1 for n in Counter(rows).values())
        assert found[name] == (len(rows), repeated, conflicts, ids.count(None), sum(i is not None and i not in applicants for i in ids))
        assert repeated >= 7


def test_empty_tables(spark, small_dir, tmp_folder):
    for name in TRAINING_TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_folder}/{name}.parquet")
    for r in audit.audit_input_tables(spark, tmp_folder).collect():
        assert tuple(r)[1:] == (0, 0, 0 if r.table_name in audit.RECORD_IDS else None, 0, 0)
