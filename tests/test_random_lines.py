"""Random lines through the tokenizer and the point-line rule, against the plain-Python rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spreadkit.operators import counting as C
from spreadkit.sources.points import point_line_rejects, read_points
from tests import brute

label_lines = st.lists(
    st.text(alphabet=st.sampled_from(list("0123456789  ab\tZé-.")), max_size=24), min_size=1, max_size=40
)
number_lines = st.lists(
    st.one_of(
        st.text(alphabet=st.sampled_from(list("0123456789.,+-eE \tNa")), max_size=20),
        st.tuples(st.floats(allow_nan=False, allow_infinity=False, width=32), st.floats(allow_nan=False, allow_infinity=False, width=32))
        .map(lambda t: f"{t[0]},{t[1]}"),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(label_lines)
def test_tokenizer_matches_rule(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    got = sorted((r["line_id"], r["token_no"], r["record_id"], r["class"]) for r in C.tokenize_classes(df).collect())
    want = sorted((i, pos, rid, cls) for i, line in enumerate(lines) for pos, rid, cls in brute.tokenize(line))
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(number_lines)
def test_point_rule_matches(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    good = {r["id"]: list(r["vec"]) for r in read_points(df, 2).collect()}
    bad = {r["line_id"]: r["reason"] for r in point_line_rejects(df, 2).collect()}
    for i, line in enumerate(lines):
        reason, vec = brute.judge_line(line, 2)
        if reason is None:
            assert good[i] == vec, line
        else:
            assert bad[i] == reason, line
