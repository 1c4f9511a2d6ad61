"""What moves a logistic score: the features behind one request's score, and how
far a day's requests lie from the data that the model was fitted on.

Only the fields that a request sends are looked at one by one. A feature that is
not sent has the value 0 in every request, so its part of the score is the same
everywhere and is worked out once per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.plans import loan_config as cfg
from riskfold.plans.scoring import model_params, prepared, requests_of, with_features
from riskfold.sources.params import ScoringParams, params_frame


def _sent_features(requests: DataFrame, p: ScoringParams) -> DataFrame:
    """Accepted requests with ``_sent``: the features of the model that each one sends."""
    fx = with_features(prepared(requests).where("accepted"))
    known = F.lit(list(p.features))
    return fx.withColumn("_sent", F.map_filter("_x", lambda name, _: F.array_contains(known, name)))


def explain_request_scores(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID, k: int = 4) -> DataFrame:
    """The ``k`` features that raise each accepted request's score most, with what
    each adds to the score before it becomes a probability, and whether the request
    sent it. Equal contributions are ranked by their place in the model."""
    p = model_params(spark, base_dir, model_id)
    rows = [(f, i, c, s, w) for i, (f, c, s, w) in enumerate(zip(p.features, p.centers, p.scales, p.weights))]
    unsent = sorted((-(w * (0.0 - c) / s), i, f) for f, i, c, s, w in rows if w * (0.0 - c) / s > 0)
    entry = "array<struct<less: double, at: int, feature: string, sent: boolean>>"
    # All of a model's features are a bounded list; of those not sent, the best k suffice
    # once the sent ones are taken out.
    rest = F.lit([f for *_, f in unsent]) if unsent else F.array().cast("array<string>")
    place = F.create_map(*(x for f, i, *_ in rows for x in (F.lit(f), F.lit(i))))
    numbers = {name: F.lit([float(r[j]) for r in rows]) for name, j in (("center", 2), ("scale", 3), ("weight", 4))}

    def sent(e):
        at = F.element_at(place, e["key"])
        center, scale, weight = (F.get(numbers[n], at) for n in ("center", "scale", "weight"))
        return F.struct((-(weight * (e["value"] - center) / scale)).alias("less"), at.alias("at"), e["key"].alias("feature"), F.lit(True).alias("sent"))

    less, at = F.lit([u[0] for u in unsent] or [0.0]), F.lit([u[1] for u in unsent] or [0])
    others = F.slice(
        F.filter(
            F.transform(rest, lambda f, i: F.struct(F.get(less, i).alias("less"), F.get(at, i).alias("at"), f.alias("feature"), F.lit(False).alias("sent"))),
            lambda e: ~F.map_contains_key(F.col("_sent"), e["feature"]),
        ),
        1, k,
    ).cast(entry)
    own = F.filter(F.transform(F.map_entries("_sent"), sent), lambda e: e["less"] < 0).cast(entry)
    best = F.slice(F.array_sort(F.concat(own, others)), 1, k)
    return (
        _sent_features(requests_of(spark, base_dir), p)
        .select("request_id", "received_at", F.posexplode(best).alias("place", "e"))
        .select("request_id", "received_at", (F.col("place") + 1).alias("rank"), "e.feature", (-F.col("e.less")).alias("contribution"), "e.sent")
    )


def request_feature_shift(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    """Per UTC day, channel and feature of the model: how many accepted requests
    sent it, its mean, how far that lies from the training data in units of its
    scale, and how much this moves the mean score."""
    p = model_params(spark, base_dir, model_id)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    rows = _sent_features(requests_of(spark, base_dir), p).withColumn("day", day).select("day", "channel", "_sent")
    # A row without a feature counts the requests; all others are sums over sent features.
    entries = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("feature"), F.lit(0.0).alias("value"))),
        F.transform(F.map_entries("_sent"), lambda e: F.struct(e["key"].alias("feature"), e["value"].alias("value"))),
    )
    sums = rows.select("day", "channel", F.inline(entries)).groupBy("day", "channel", "feature").agg(
        F.count("*").alias("n"), F.sum("value").alias("total")
    ).persist()
    days = sums.where("feature IS NULL").select("day", "channel", F.col("n").alias("n_rows"))
    model = params_frame(spark, p).select("feature", "center", "scale", "weight")
    every = days.withColumn("feature", F.explode(F.lit(list(p.features)))).join(F.broadcast(model), "feature")  # one row per feature
    found = every.alias("e").join(
        sums.alias("s"), (F.col("e.day") == F.col("s.day")) & F.col("e.channel").eqNullSafe(F.col("s.channel")) & (F.col("e.feature") == F.col("s.feature")), "left"
    )
    mean = F.coalesce(F.col("total"), F.lit(0.0)) / F.col("n_rows")
    shift = (mean - F.col("center")) / F.col("scale")
    return found.select(
        "e.day", "e.channel", "e.feature", "n_rows", (F.coalesce("n", F.lit(0)) / F.col("n_rows")).alias("share_sent"),
        mean.alias("mean_x"), shift.alias("shift"), (F.col("weight") * shift).alias("score_effect"),
    )
