"""Property tests: the Spark expressions against plain-Python definitions on generated input."""

import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewise.functions import id_from_text, id_list, round_ratio

_PIECE = st.one_of(
    st.integers(min_value=0, max_value=10**20).map(str),
    st.sampled_from(["", " ", "\t", "x", "n/a", "null", "12a", "1;5", "+3", "-4", "007", " 1 2 "]),
    st.text(alphabet=" \t0123456789ab;", max_size=6),
)
_LIST = st.lists(st.tuples(st.sampled_from(["", " ", "\t", "  "]), _PIECE,
                           st.sampled_from(["", " ", "\t"])), max_size=8) \
    .map(lambda parts: ",".join(a + p + b for a, p, b in parts))


def python_id_list(text):
    if text is None:
        return []
    out = []
    for piece in text.split(","):
        piece = piece.strip(" \t")
        if re.fullmatch(r"[0-9]+", piece) and int(piece) < 2**63:
            out.append(int(piece))
    return out


def python_id(text):
    if text is None:
        return None
    text = text.strip(" \t")
    if re.fullmatch(r"[0-9]+", text) and int(text) < 2**63:
        return int(text)
    return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), _LIST), min_size=1, max_size=40))
def test_id_list_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(id_list(F.col("s")).alias("ids"), id_from_text(F.col("s")).alias("id")) \
        .collect()
    assert [r["ids"] for r in rows] == [python_id_list(t) for t in texts]
    assert [r["id"] for r in rows] == [python_id(t) for t in texts]


def python_round(num, den):
    if den == 0:
        return None
    q = Fraction(abs(num), abs(den)) * 100
    value = int(q + Fraction(1, 2)) / 100
    return -value if (num < 0) != (den < 0) and value else value


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)),
                min_size=1, max_size=60))
def test_round_ratio_matches_fractions(spark, pairs):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("d", T.LongType())])
    df = spark.createDataFrame(pairs, schema)
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [python_round(n, d) for n, d in pairs]
