import numpy as np

from stationlake.llm import quality


def test_threshold_follows_the_share_of_worse_documents_not_of_the_sample():
    draw = np.random.default_rng(4)
    better, worse = draw.normal(1, 1, (18_000, 2)), draw.normal(-1, 1, (2_000, 2))
    weights, threshold = quality.fit(better[:2_000], worse, (18_000, 2_000))
    rejected = np.mean(np.concatenate([better, worse]) @ weights < threshold)
    assert abs(rejected - 0.1) < 0.01
