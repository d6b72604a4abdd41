"""Learned views: held-out accuracy, segment assignment, robust scores."""

from __future__ import annotations

import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.operators import learning
from ledgerline.plans import contracts
from ledgerline.plans.tables import records


def test_classifier_accuracy_on_held_out_rows(spark, sf001):
    row = contracts.product_type_classifier(spark, sf001).first()
    usable = learning.type_training_rows(records(spark, sf001))
    cut = F.col("received_at") < F.lit("2024-11-01").cast("timestamp_ntz")
    assert row.train_rows == usable.where(cut).count()
    assert row.test_rows == usable.where(~cut).count()
    assert row.accuracy >= 0.95


def test_kmeans_segments_cover_usable_rows(spark, sf001):
    recs = records(spark, sf001)
    seg = learning.kmeans_price_segments(recs, k=4, seed=3)
    rows = seg.collect()
    usable = learning.pricing_features(recs).dropna(subset=["TTC", "tva", "months_to_expiry"]).count()
    assert len(rows) == usable
    assert {r.segment for r in rows} <= set(range(4))
    assert all(r.distance >= 0 for r in rows)
    again = learning.kmeans_price_segments(recs, k=4, seed=3)
    assert sorted(r.segment for r in again.collect()) == sorted(r.segment for r in rows)


def test_anomaly_scores_match_group_statistics(spark, odd):
    rows = learning.ttc_anomaly_scores(records(spark, odd)).collect()
    groups = defaultdict(list)
    for r in rows:
        if r.TTC is not None:
            groups[(r.product_type, r.city, r.tva)].append(r.TTC)
    for r in rows:
        if r.TTC is None:
            assert r.score is None and r.is_anomaly is False
            continue
        vals = sorted(groups[(r.product_type, r.city, r.tva)])
        assert r.group_rows == len(vals)
        assert r.median_ttc in vals
        if len(vals) % 2 == 1:
            assert r.median_ttc == statistics.median(vals)
        q1, q3 = _rank_value(vals, 0.25), _rank_value(vals, 0.75)
        assert abs(r.iqr_ttc - (q3 - q1)) < 1e-9
        spread = max(r.iqr_ttc / 1.349, 0.01 * abs(r.median_ttc), 0.01)
        assert abs(r.score - abs(r.TTC - r.median_ttc) / spread) < 1e-9
        assert r.is_anomaly == (r.score > 3.5)


def test_departure_from_a_group_with_one_price_is_an_anomaly(spark):
    # Records made up for the test.
    rows = [(str(i), "100|0.2", "{}", "f") for i in range(9)] + [("9", "10000|0.2", "{}", "f")]
    scored = learning.ttc_anomaly_scores(spark.createDataFrame(rows, "Id_Client string, HTT_TVA string, MetaData string, source_file string"))
    assert {r.Id_Client: (round(r.score), r.is_anomaly) for r in scored.collect()} == {
        **{str(i): (0, False) for i in range(9)},
        "9": (9900, True),
    }


def _rank_value(sorted_vals, q):
    """Smallest value whose rank reaches q * n (the exact answer of percentile_approx)."""
    import math

    n = len(sorted_vals)
    return sorted_vals[max(0, math.ceil(q * n) - 1)]


def test_kmeans_assigns_each_point_to_nearest_segment_mean(spark, sf001):
    import numpy as np

    recs = records(spark, sf001)
    rows = learning.kmeans_price_segments(recs, k=4, seed=3).collect()
    x = np.array([[r.TTC, r.tva, r.months_to_expiry] for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    seg = np.array([r.segment for r in rows])
    centres = np.array([z[seg == k].mean(axis=0) for k in sorted(set(seg))])
    labels = sorted(set(seg))
    nearest = np.array([labels[i] for i in np.argmin(((z[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)])
    assert (nearest == seg).mean() >= 0.99
    dist = np.sqrt(((z - centres[np.searchsorted(labels, seg)]) ** 2).sum(axis=1))
    assert np.allclose(dist, [r.distance for r in rows], atol=0.05)
