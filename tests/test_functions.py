"""Column functions against plain-Python definitions on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from planforge.functions.text import WHITE_SPACE_CHARS, WHOLE_NUMBER, blank_to_null, strip_ws, whole_number

TEXT = st.lists(
    st.text(alphabet="0123456789.+-e a\t　 x", max_size=8) | st.sampled_from(
        ["2006", " 2006", "2006.0", "2006.", "2006.5", "N/A", "", "+12", "-0", "99999999999", "2006.00",
         "20 06", "2006 .0", ".5", "1e3", "٢٠٠٦"]),
    min_size=1, max_size=40,
)


def py_whole(s):
    if s is None:
        return None
    t = s.strip()
    if not re.match(WHOLE_NUMBER, t):
        return None
    v = int(t.split(".")[0])
    return v if -2**31 <= v < 2**31 else None


@settings(max_examples=25, deadline=None)
@given(TEXT)
def test_whole_number_and_strip_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    got = df.select(whole_number("v").alias("n"), strip_ws("v").alias("s"), blank_to_null("v").alias("b")).collect()
    for v, r in zip(values + [None], got):
        assert r.n == py_whole(v), v
        assert r.s == (None if v is None else v.strip(WHITE_SPACE_CHARS)), v
        assert r.s == (None if v is None else v.strip()), v
        stripped = None if v is None else v.strip()
        assert r.b == (None if stripped in (None, "", "N/A") else stripped), v
