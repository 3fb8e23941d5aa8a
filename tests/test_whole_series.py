"""Jobs that cover every day, every stop and every feature pair, against pandas and plain loops."""

import datetime as dt

import numpy as np
import pandas as pd

from marketlens.plans import delivery


def test_silhouettes_in_blocks(monkeypatch):
    monkeypatch.setattr(delivery, "SILHOUETTE_ROWS", 7)
    rng = np.random.default_rng(5)
    n = 30
    stops = pd.DataFrame({"stop_id": range(n), "plan_id": "p", "latitude": rng.normal(size=n), "longitude": rng.normal(size=n),
                          "cluster_id": [9] + [i % 3 for i in range(1, n)]})
    got = delivery.silhouettes(stops).silhouette
    for i, s in stops.iterrows():
        km = pd.Series(delivery._hav(s.latitude, s.longitude, stops.latitude, stops.longitude)).drop(i)
        means = km.groupby(stops.cluster_id.drop(i)).mean()
        expected = 0.0
        if s.cluster_id in means:
            a, b = means[s.cluster_id], means.drop(s.cluster_id).min()
            expected = (b - a) / max(a, b)
        assert abs(got[i] - expected) < 1e-6
