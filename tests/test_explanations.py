"""Explanations of logistic scores against the scaled vectors they are made of."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskfold.plans import explanations as ex
from riskfold.plans import scoring as S


@pytest.fixture(scope="module")
def parts(spark, small_dir):
    """Per request row: the parts of its score by feature, and the features it sent."""
    p = S.model_params(spark, small_dir, "m_v2")
    sent = defaultdict(set)
    for r in S.one_hot_requests(spark, small_dir).collect():
        sent[r.request_id, r.received_at].add(r.feature)
    rows = [(r.request_id, r.received_at, [w * x for w, x in zip(p.weights, r.x_scaled)]) for r in S.scale_requests(spark, small_dir).collect()]
    return p, rows, sent


@pytest.mark.parametrize("k", [4, 200])
def test_largest_contributions(spark, small_dir, parts, k):
    p, rows, sent = parts
    expected = []
    for request_id, received_at, values in rows:
        best = sorted(((-v, i) for i, v in enumerate(values) if v > 0))[:k]
        expected += [(request_id, received_at, n, p.features[i], p.features[i] in sent[request_id, received_at], -v) for n, (v, i) in enumerate(best, 1)]
    found = ex.explain_request_scores(spark, small_dir, k=k).collect()
    found = [(r.request_id, r.received_at, r.rank, r.feature, r.sent, r.contribution) for r in found]
    assert len(found) == len(expected) > 0
    for a, b in zip(sorted(found), sorted(expected)):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5])


def test_shift_adds_up_to_the_mean_score(spark, small_dir, parts):
    p, rows, _ = parts
    channel = {(r.request_id, r.received_at): r.channel for r in S.requests_of(spark, small_dir).collect()}
    scores, effects = defaultdict(list), defaultdict(float)
    for request_id, received_at, values in rows:
        scores[received_at.date(), channel[request_id, received_at]].append(p.bias + sum(values))
    found = ex.request_feature_shift(spark, small_dir).collect()
    for r in found:
        effects[r.day, r.channel] += r.score_effect
        assert r.n_rows == len(scores[r.day, r.channel]) and 0 <= r.share_sent <= 1
    assert len(found) == len(scores) * len(p.features) and set(effects) == set(scores)
    for group, values in scores.items():
        assert p.bias + effects[group] == pytest.approx(sum(values) / len(values))


def test_shares_of_sent_features(spark, small_dir, parts):
    _, rows, sent = parts
    found = ex.request_feature_shift(spark, small_dir).where("feature = 'AMT_CREDIT'").agg(F.sum(F.col("n_rows") * F.col("share_sent"))).first()[0]
    assert found == pytest.approx(sum("AMT_CREDIT" in sent[r[0], r[1]] for r in rows))
