"""Running totals against a pandas computation on generated inputs."""

from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chargeflow.operators.ordering import running_totals

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "hot"]),
        st.integers(min_value=0, max_value=30),
        st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False)),
    ),
    min_size=1,
    max_size=120,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(min_value=1, max_value=9))
def test_matches_pandas(spark, rows, partitions):
    data = [(g, k, i, v) for i, (g, k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, k int, tie long, v decimal(12,2)")
    out = running_totals(df, ["k", "tie"], within="g", count_as="n", sums={"s": "v"}, num_partitions=partitions)
    got = {r["tie"]: (r["n"], r["s"]) for r in out.collect()}

    pdf = pd.DataFrame(data, columns=["g", "k", "tie", "v"]).sort_values(["g", "k", "tie"])
    pdf["v0"] = pdf["v"].map(lambda x: x if x is not None else Decimal(0))
    pdf["n"] = pdf.groupby("g").cumcount() + 1
    pdf["s"] = pdf.groupby("g")["v0"].transform(lambda s: s.cumsum())
    want = {int(r.tie): (int(r.n), Decimal(r.s)) for r in pdf.itertuples()}
    assert got == want
