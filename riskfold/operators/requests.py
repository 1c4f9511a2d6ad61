"""Scoring requests: parse, validate, clean and one-hot encode open JSON
records.

Every step is a row-local projection over VARIANT values, so batch and
streaming share the same code and none of it shuffles.

Validation rules (one reason per failed rule, ``"<field>: <rule>"``):

* the body, white space trimmed, is one JSON object (else ``body``);
  a field named twice keeps its last value;
* each required amount is present, not null, and a JSON number or a string
  holding a decimal number;
* the required whole number is present, not null, and a whole JSON number
  or a string holding an integer;
* the required text field is present, not null, and a JSON string;
* no field holds an object or an array;
* no number is infinite or NaN;
* no field is named ``FIELD_value`` where field ``FIELD`` holds the string
  ``value`` (its one-hot name would collide).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions import json_fields as J
from riskfold.plans import loan_config as cfg

REASON_SCHEMA = "array<struct<field:string,rule:string>>"


def _entries(m: Column) -> Column:
    """Fields of the object as (key, value, t, d, s) structs: t is the JSON
    type, d the value as a double (numbers and booleans), s the text of a
    JSON string."""

    def entry(e):
        t = J.json_type(e["value"])
        return F.struct(
            e["key"].alias("key"),
            e["value"].alias("value"),
            t.alias("t"),
            F.when(J.is_number_type(t) | (t == "BOOLEAN"), J.as_double(e["value"])).alias("d"),
            F.when(t == "STRING", J.as_string(e["value"])).alias("s"),
        )

    return F.transform(F.map_entries(m), entry)


def with_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_obj`` (VARIANT object or NULL), ``_m`` (field map) and
    ``_f`` (typed field entries). Call ``last_value_wins`` on the session
    first so a repeated field keeps its last value."""
    obj = J.parse_object(F.col(body))
    return df.withColumn("_obj", obj).withColumn("_m", J.as_field_map(F.col("_obj"))).withColumn(
        "_f", _entries(F.col("_m"))
    )


def _field(name: str) -> tuple[Column, Column, Column]:
    v = F.try_element_at(F.col("_m"), F.lit(name))
    present = F.map_contains_key(F.col("_m"), F.lit(name))
    return v, present, J.json_type(v)


def required_double(name: str) -> Column:
    """The field as a finite double when it is a number or a decimal string."""
    v, _, t = _field(name)
    d = J.as_double(v)
    s = J.as_string(v)
    num = F.when(J.is_number_type(t), d)
    txt = F.when((t == "STRING") & s.rlike(J.DECIMAL_TEXT), s.try_cast("double"))
    val = F.coalesce(num, txt)
    return F.when(~F.isnan(val) & (F.abs(val) != F.lit(float("inf"))), val)


def required_whole(name: str) -> Column:
    """The field as a bigint when it is a whole number or an integer string."""
    v, _, t = _field(name)
    d = J.as_double(v)
    whole_number = J.is_number_type(t) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))) & (F.floor(d) == d)
    num = F.when(whole_number, F.try_variant_get(v, "$", "decimal(38,0)").try_cast("bigint"))
    s = J.as_string(v)
    txt = F.when((t == "STRING") & s.rlike(J.INTEGER_TEXT), s.try_cast("bigint"))
    return F.coalesce(num, txt)


def required_text(name: str) -> Column:
    v, _, t = _field(name)
    return F.when(t == "STRING", J.as_string(v))


def _reason(field: Column | str, rule: str) -> Column:
    f = F.lit(field) if isinstance(field, str) else field
    return F.struct(f.alias("field"), F.lit(rule).alias("rule"))


def _required_rule(name: str, type_ok: Column, rule: str) -> Column:
    _, present, t = _field(name)
    return (
        F.when(~present, F.array(_reason(name, "missing")))
        .when(t == "VOID", F.array(_reason(name, "null")))
        .when(~F.coalesce(type_ok, F.lit(False)), F.array(_reason(name, rule)))
        .otherwise(F.array().cast(REASON_SCHEMA))
    )


def _amount_type_ok(name: str) -> Column:
    """Any JSON number (a non-finite one fails the finiteness rule instead),
    or a string holding a finite decimal number."""
    _, _, t = _field(name)
    return J.is_number_type(t) | (t == "STRING") & required_double(name).isNotNull()


def failures() -> Column:
    """Failed rules as (field, rule) structs; empty when the request is valid.
    Needs the columns added by ``with_fields``."""
    fields = F.col("_f")
    nested = F.transform(F.filter(fields, lambda e: J.is_nested_type(e["t"])), lambda e: _reason(e["key"], "nested value"))
    nonfinite = F.transform(
        F.filter(
            fields,
            lambda e: J.is_number_type(e["t"]) & (F.isnan(e["d"]) | (F.abs(e["d"]) == F.lit(float("inf")))),
        ),
        lambda e: _reason(e["key"], "not finite"),
    )
    clash = F.transform(
        F.filter(
            fields,
            lambda e: (e["t"] == "STRING") & F.map_contains_key(F.col("_m"), F.concat(e["key"], F.lit("_"), e["s"])),
        ),
        lambda e: _reason(F.concat(e["key"], F.lit("_"), e["s"]), "name clash"),
    )
    rules = [_required_rule(n, _amount_type_ok(n), "not a number") for n in cfg.REQUEST_DOUBLES]
    rules.append(_required_rule(cfg.REQUEST_WHOLE, required_whole(cfg.REQUEST_WHOLE).isNotNull(), "not a whole number"))
    rules.append(_required_rule(cfg.REQUEST_TEXT, required_text(cfg.REQUEST_TEXT).isNotNull(), "not a string"))
    all_rules = F.concat(*rules, nested, nonfinite, clash)
    return F.when(F.col("_obj").isNull(), F.array(_reason("body", "not one JSON object"))).otherwise(all_rules)


def reason_text(failed: Column) -> Column:
    return F.transform(failed, lambda r: F.concat(r["field"], F.lit(": "), r["rule"]))


def validate(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``accepted``, ``reasons`` (text) and ``_failed`` (structured), with
    the parsing columns kept for later steps."""
    out = with_fields(df, body).withColumn("_failed", failures())
    return out.withColumns({"accepted": F.size("_failed") == 0, "reasons": reason_text(F.col("_failed"))})


def parsed_fields(df: DataFrame) -> DataFrame:
    """The five typed scoring fields plus every other field as JSON text."""
    typed = {n: required_double(n) for n in cfg.REQUEST_DOUBLES}
    typed[cfg.REQUEST_WHOLE] = required_whole(cfg.REQUEST_WHOLE)
    typed[cfg.REQUEST_TEXT] = required_text(cfg.REQUEST_TEXT)
    known = list(typed)
    extras_entries = F.filter(F.col("_f"), lambda e: ~e["key"].isin(*known))
    extras = F.map_from_entries(
        F.transform(
            extras_entries,
            lambda e: F.struct(e["key"], F.when(e["t"] != "VOID", F.to_json(e["value"]))),
        )
    )
    parsed = F.col("_obj").isNotNull()
    cols = {n: F.when(parsed, c) for n, c in typed.items()}
    cols["extras"] = F.when(parsed, extras)
    cols["parsed"] = parsed
    return df.withColumns(cols)


def one_hot_entries(sentinel: int = cfg.DAYS_SENTINEL) -> Column:
    """Named numeric features of a valid request as (feature, value) structs.

    Numbers pass through under the field name; a required number sent as a
    numeric string counts as that number; the whole-number field's
    placeholder becomes 0; a text field ``F`` holding ``v`` gives ``F_v`` = 1;
    true and false give 1 and 0; a null field gives nothing."""
    doubles = list(cfg.REQUEST_DOUBLES)
    whole = cfg.REQUEST_WHOLE

    def entry(e):
        key, t, d, txt = e["key"], e["t"], e["d"], e["s"]
        as_number = F.coalesce(d, txt.try_cast("double"))
        whole_v = F.when(as_number == F.lit(float(sentinel)), F.lit(0.0)).otherwise(as_number)
        is_req = key.isin(*doubles, whole)
        name = F.when((t == "STRING") & ~is_req, F.concat(key, F.lit("_"), txt)).otherwise(key)
        value = (
            F.when(key == whole, whole_v)
            .when(is_req, as_number)
            .when(t == "STRING", F.lit(1.0))
            .otherwise(d)
        )
        return F.struct(name.alias("feature"), value.alias("value"))

    kept = F.filter(F.col("_f"), lambda e: e["t"] != "VOID")
    return F.transform(kept, entry)


def with_feature_map(df: DataFrame, entries: Column, out: str = "_x") -> DataFrame:
    """Add the (feature, value) entries as a map column; if two entries share
    a name the one from the later field wins. The sorted entries are kept in
    their own column so the optimizer does not re-evaluate them per element."""
    indexed = F.transform(entries, lambda e, i: F.struct(e["feature"].alias("f"), i.alias("i"), e["value"].alias("v")))
    staged = df.withColumn("_ord", F.array_sort(indexed))
    o = F.col("_ord")
    last = F.filter(o, lambda e, j: (j + 1 == F.size(o)) | (F.element_at(o, j + 2)["f"] != e["f"]))
    return staged.withColumn(out, F.map_from_entries(F.transform(last, lambda e: F.struct(e["f"], e["v"])))).drop("_ord")


def sentinel_to_zero(c: Column, sentinel: int = cfg.DAYS_SENTINEL) -> Column:
    return F.when(c == F.lit(sentinel), F.lit(0).cast("bigint")).otherwise(c)
