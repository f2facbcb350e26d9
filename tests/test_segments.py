import numpy as np
import pytest
from supplylens.plans import segments
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    (segments.cluster_centers, segments.CLUSTER_CENTERS_SQL, ["cluster"]),
    (segments.name_segments, segments.NAME_SEGMENTS_SQL, ["sku_id"]),
    (segments.segment_sizes, segments.SEGMENT_SIZES_SQL, ["segment"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, key, scale):
    d = data_dir(scale)
    assert_matches(query(spark, d), d, sql, key)


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))
