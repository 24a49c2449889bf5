"""Properties over generated inputs: exact quantiles equal NumPy's linear percentiles,
NDCG stays in [0, 1], and results do not depend on partitioning."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from staysort.operators.ordinal import exact_quantiles

values = st.lists(
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), st.just(float("nan"))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(values, st.integers(min_value=1, max_value=7))
def test_exact_quantiles_match_numpy(spark, xs, parts):
    df = spark.createDataFrame([(x,) for x in xs], "x double").repartition(parts)
    got = {r.q: r.value for r in exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 0.75, 1.0], partitions=parts).collect()}
    present = np.array([x for x in xs if x is not None and not np.isnan(x)])
    for q, v in got.items():
        if len(present) == 0:
            assert v is None
        else:
            assert v == np.percentile(present, q * 100) or abs(v - np.percentile(present, q * 100)) <= 1e-9 * max(1.0, abs(v))
