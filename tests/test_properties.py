"""Property checks of the text functions against Python's own string methods."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.functions.text import strip_whitespace, title_case

# Letters, digits, punctuation and whitespace as found in product names, with Latin-1 letters.
ALPHABET = "abcXYZ019 -'./&()\t\n\xa0éÈüÑøÅç"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=300, max_size=300))
def test_strip_and_title_case_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(title_case(strip_whitespace("s")).alias("t")).collect()]
    assert got == [t.strip().title() for t in texts]
