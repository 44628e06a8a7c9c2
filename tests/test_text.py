"""Parsing of payloads and landed lines, including malformed input."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartpulse.functions.text import csv_field_count, csv_fields, parse_float, parse_int, strip_ws, unquoted_line
from cartpulse.sources.landed import parsed_lines, raw_layer
from cartpulse.sources.topic import decode_events, encode_lines
from cartpulse.operators.dimension import accepted_pairs, item_dimension, rejected_lines
from cartpulse.schema import EVENT_COLUMNS, EVENT_SCHEMA


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,1", ["a", "1"]),
        (",a", ["", "a"]),
        ("a,", ["a", ""]),
        ("", []),
        ('"a,b",1,2', ["a,b", "1", "2"]),
        ('a,"say ""hi""",', ["a", 'say "hi"', ""]),
        (",,", ["", "", ""]),
    ],
)
def test_csv_fields(spark, line, fields):
    assert _one(spark, csv_fields, line) == fields
    assert _one(spark, csv_field_count, line) == len(fields)


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), ("+7", 7), ("-3", -3), ("1.0", None), (" 3", None), ("N/A", None), ("", None), ("99999999999", None)],
)
def test_parse_int(spark, text, value):
    assert _one(spark, parse_int, text) == value


@pytest.mark.parametrize(
    "text,value",
    [("1.5", 1.5), (" 2.25 ", 2.25), ("1e3", 1000.0), ("N/A", None), ("", None), ("NaN", None), ("1f", None)],
)
def test_parse_float(spark, text, value):
    assert _one(spark, parse_float, text) == value


def test_strip_unicode_white_space(spark):
    # Tab, no-break space and ideographic space, all of which plain trim() keeps.
    assert _one(spark, strip_ws, "\t SKU1　 ") == "SKU1"
    assert _one(spark, strip_ws, "a b") == "a b"
    assert _one(spark, strip_ws, None) is None


def _decode(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset long, value binary")
    return {r.msg_offset: r for r in decode_events(df, keep=("msg_offset",)).collect()}


def test_decode_malformed_payloads(spark):
    good = "U1,I1,30,1,2,3,10.5,100,5,6,99.9,0.1,Cat,10,0.5,2,1,3,4,5,6,1,1,0,0,7,1.5,0.1,0.2,0.3,0.4,1"
    rows = _decode(
        spark,
        [
            good.encode(),
            (good + "\r").encode(),
            b"U1,I1",
            (good + ",extra,fields").encode(),
            b"user_id,item_id,age",
            b"",
            None,
            'U1,I1,1.0, 3,N/A,,x,,,,,,"A,B",1'.encode(),
        ],
    )
    assert rows[0].label == 1 and rows[0].category == "Cat" and rows[0].price == pytest.approx(99.9)
    assert rows[1].label == 1
    assert rows[2].item_id == "I1" and rows[2].age is None and rows[2].label is None
    assert rows[3].label == 1
    assert (rows[4].user_id, rows[4].item_id, rows[4].age) == ("user_id", "item_id", None)
    assert all(rows[5][c] is None for c in EVENT_COLUMNS)
    assert all(rows[6][c] is None for c in EVENT_COLUMNS)
    odd = rows[7]
    assert (odd.age, odd.gender, odd.user_level, odd.purchase_freq) == (None, None, None, None)
    assert odd.category == "A,B" and odd.title_length == 1


def test_encode_then_decode_round_trip(spark):
    # Made-up records with awkward strings: commas, quotes, spaces and NULLs.
    src = spark.createDataFrame(
        [("U,1", 'I"2', " padded ", 5, 2.5, 1), (None, "", "x\ny", None, None, None)],
        "user_id string, item_id string, category string, age int, price float, label int",
    )
    full = src.select(*[F.col(f.name) if f.name in src.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in EVENT_SCHEMA.fields])
    lines = encode_lines(full.withColumn("k", F.monotonically_increasing_id()), keep=("k",))
    back = decode_events(lines, keep=("k",)).orderBy("k").collect()
    assert (back[0].user_id, back[0].item_id, back[0].category, back[0].age, back[0].price, back[0].label) == (
        "U,1", 'I"2', " padded ", 5, 2.5, 1)
    assert (back[1].user_id, back[1].item_id, back[1].category, back[1].age) == (None, None, "x\ny", None)


def _lines(spark, lines):
    rows = [("f1", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_raw_layer_is_quote_blind(spark):
    header = ",".join(EVENT_COLUMNS)
    lines = _lines(spark, [header, 'U1,I1,1,2,3,4,5.5,6,7,8,9.5,0.1,"A,B",9', "", "U2,\\N,,x"])
    got = {r.line_no: r for r in raw_layer(lines).collect()}
    assert sorted(got) == [2, 4]
    assert got[2].category == '"A' and got[2].title_length is None
    assert got[4].item_id is None and got[4].age is None and got[4].gender is None


def test_dimension_loader_cases(spark):
    header = ",".join(EVENT_COLUMNS)
    pad = ",".join(["0"] * 10)
    lines = _lines(
        spark,
        [
            header,
            "a,b,c,d,e,f,g,h,i,j,k,l",  # 12 fields: rejected
            "",  # blank: rejected with 0 fields
            f"u,\tIT1,{pad},",  # 13 fields, empty 13th kept
            f"u,IT2　,{pad},A",
            f"u,IT2,{pad},B",
            f"u,IT2,{pad},B",
            f"u,IT1,{pad},A",
        ],
    )
    parsed = parsed_lines(lines)
    rejected = sorted((r.line_no, r.n_fields) for r in rejected_lines(parsed).collect())
    assert rejected == [(2, 12), (3, 0)]
    dim = {r.item_id: r.category for r in item_dimension(accepted_pairs(parsed), ["file_path", "line_no"]).collect()}
    assert dim == {"IT1": "", "IT2": "A"}


def test_long_quoted_field_does_not_exhaust_the_stack(spark):
    # A made-up line with a 200,000-character quoted category.
    long = "x," * 100_000
    line = f'a,"{long}",b'
    assert _one(spark, csv_field_count, line) == 3
    assert _one(spark, csv_fields, line)[1] == long


@given(st.lists(st.text(alphabet='a",b ', max_size=12), min_size=1, max_size=20))
@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_replayed_lines_match_a_csv_reader(spark, lines):
    import csv

    got = spark.createDataFrame(list(enumerate(lines)), "n int, line string").select("n", unquoted_line("line").alias("v"))
    want = {n: ",".join(next(csv.reader([line]), [])) for n, line in enumerate(lines)}
    assert {r.n: r.v for r in got.collect()} == want
