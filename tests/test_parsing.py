"""Number and hour parsing against plain-Python statements of the same rules, on random text."""

import math
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from airtrace.functions.parsing import NUMBER_CHARS, parse_hour, parse_number


def _python_number(text):
    """Only sign, digits, point, exponent and surrounding white space; a finite decimal or nothing."""
    if text is None or any(c not in NUMBER_CHARS for c in text):
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def _python_hour(date_text, time_text):
    """A zero-padded yyyy-MM-dd date and an HH:00 time, as a UTC instant; anything else is nothing."""
    if date_text is None or time_text is None or len(date_text) != 10 or len(time_text) != 5:
        return None
    if not (date_text[:4].isdigit() and date_text[5:7].isdigit() and date_text[8:].isdigit()
            and date_text[4] == "-" and date_text[7] == "-"):
        return None
    if not (time_text[:2].isdigit() and time_text[2:] == ":00" and int(time_text[:2]) <= 23):
        return None
    if not all(c in "0123456789" for c in date_text.replace("-", "") + time_text[:2]):
        return None
    try:
        day = datetime.strptime(date_text, "%Y-%m-%d")
    except ValueError:
        return None
    return (day + timedelta(hours=int(time_text[:2]))).replace(tzinfo=timezone.utc)


# Made-up measurement text: number characters mixed with a few that spell the forms the
# double cast would otherwise accept (NaN, Infinity, hex, suffixes, digit separators).
_number_text = st.one_of(
    st.none(),
    st.text(alphabet=NUMBER_CHARS + "naNIfinityxXpdDfF_,", max_size=10),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.decimals(allow_nan=False, allow_infinity=False, places=4).map(str),
)

# Made-up date and time text: mostly well formed, with unpadded, impossible and off-hour forms.
_date_text = st.one_of(
    st.none(),
    st.dates(min_value=datetime(1900, 1, 1).date(), max_value=datetime(2100, 12, 31).date()).map(str),
    st.text(alphabet="0123456789-/ ", min_size=8, max_size=11),
    st.sampled_from(["2019-02-29", "2020-02-29", "2019-13-01", "2019-1-01", "2019-01-32", "19-01-01x"]),
)
_time_text = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=25).map(lambda h: f"{h:02d}:00"),
    st.sampled_from(["00:30", "1:00", "24:00", "23:00", "07:00 ", "0700", "ab:00"]),
    st.text(alphabet="0123456789: ", max_size=6),
)


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(_number_text, min_size=1, max_size=200))
def test_parse_number_equals_the_plain_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r[0]: r[1] for r in df.select("i", parse_number("t")).collect()}
    assert got == {i: _python_number(t) for i, t in enumerate(texts)}


@settings(max_examples=10, deadline=None)
@given(pairs=st.lists(st.tuples(_date_text, _time_text), min_size=1, max_size=200))
def test_parse_hour_equals_the_plain_rule(spark, pairs):
    df = spark.createDataFrame([(i, d, t) for i, (d, t) in enumerate(pairs)], "i long, d string, t string")
    got = {r[0]: r[1] for r in df.select("i", parse_hour("d", "t").alias("h")).collect()}
    want = {i: _python_hour(d, t) for i, (d, t) in enumerate(pairs)}
    local = {i: (None if v is None else v.astimezone().replace(tzinfo=None)) for i, v in want.items()}
    assert got == local
