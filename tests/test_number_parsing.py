"""The strict number parsers against a brute-force statement of their grammar."""

import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartpulse.functions.text import parse_float, parse_int

INT_GRAMMAR = re.compile(r"[+-]?[0-9]+")
FLOAT_GRAMMAR = re.compile(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*")


def int_by_grammar(s):
    if s is None or not INT_GRAMMAR.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def float_by_grammar(s):
    if s is None or not FLOAT_GRAMMAR.fullmatch(s):
        return None
    return float(np.float32(float(s.strip(" \t\n\x0b\f\r"))))


# Characters that make up numbers, near-numbers and the junk seen in number fields.
ALPHABET = "0123456789+-.eE \t\nfFdDxXpNaIny/A"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=9), min_size=50, max_size=200)


def _parse(spark, values, fn, dtype):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return {r.i: r.v for r in df.select("i", fn(F.col("s")).alias("v")).collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_parse_int_matches_grammar(spark, values):
    got = _parse(spark, values + ["2147483647", "2147483648", "-2147483648", "+7", "007", " 3", "1.0", ""], parse_int, "int")
    for i, v in enumerate(values + ["2147483647", "2147483648", "-2147483648", "+7", "007", " 3", "1.0", ""]):
        assert got[i] == int_by_grammar(v), v


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_parse_float_matches_grammar(spark, values):
    extra = ["1.5", " 2.25 ", "1e3", "NaN", "Infinity", "-inf", "1.5f", "2d", "0x1p3", ".5", "5.", "N/A", "\t7\n"]
    got = _parse(spark, values + extra, parse_float, "float")
    for i, v in enumerate(values + extra):
        want = float_by_grammar(v)
        assert (got[i] is None and want is None) or (got[i] == want), repr(v)


def test_line_break_after_digits_is_not_a_number(spark):
    assert _parse(spark, ["0\n", "12\r", "7"], parse_int, "int") == {0: None, 1: None, 2: 7}
