"""Edge-line parsing rules."""

import pytest
from pyspark.sql import functions as F

from trinet.functions.text import malformed_reason
from trinet.sources.parse import malformed_lines, parse_edges, require_well_formed

# (line, expected (src, dst) or None when the line cannot be read)
CASES = [
    ("B,A", ("B", "A")),
    ('"A",A', ("A", "A")),
    (",", ("", "")),
    ("9,10", ("9", "10")),
    ("01,1", ("01", "1")),
    ("a,B", ("a", "B")),
    (" B,A\t", ("B", "A")),
    ("\xa0A,B\x1f", ("A", "B")),
    ("A, B", ("A", " B")),
    ('"A", "B"', ("A", ' "B')),
    ('"A","B"', ("A", "B")),
    ('""A"",B', ("A", "B")),
    ('"A,x",B', ("A", "x")),
    ("A,B,7", ("A", "B")),
    ("A,", ("A", "")),
    ("src,dst", ("src", "dst")),
    ("A,B\r", ("A", "B")),
    ("\u3000x ,y ", ("x ", "y")),
    ("\u00e9,e\u0301", ("\u00e9", "e\u0301")),
    ("", None),
    ("A", None),
    ("A\tB", None),
    ("  \t", None),
    ("# comment", None),
    ("a;b", None),
]


def lines_df(spark, values):
    rows = [("/f.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_path STRING, line_no BIGINT, value STRING")


def test_parser_cases(spark):
    df = lines_df(spark, [c[0] for c in CASES])
    got = {r.line_no: (r.src, r.dst) for r in parse_edges(df).collect()}
    for i, (line, want) in enumerate(CASES, start=1):
        if want is None:
            assert i not in got, line
        else:
            assert got[i] == want, line


def test_rejects_and_reasons(spark):
    df = lines_df(spark, ["", "A", "  \t", "A,B", "x\u3000"])
    rows = {r.line_no: r.reason for r in malformed_lines(df).collect()}
    assert rows == {1: "blank", 2: "no_comma", 3: "blank", 5: "no_comma"}


def test_matches_python_strip(spark):
    # Every character Python strips, and a few it keeps, around a field.
    chars = [chr(c) for c in range(0x3100) if chr(c).isspace()] + ["\x1c", "\x1d", "\x1e", "\x1f"]
    kept = ["\u200b", "\ufeff", "x"]
    values = [f"{c}a,b{c}" for c in chars + kept]
    df = lines_df(spark, values)
    got = {r.line_no: (r.src, r.dst) for r in parse_edges(df).collect()}
    for i, v in enumerate(values, start=1):
        s = v.strip().split(",")
        assert got[i] == (s[0].strip('"'), s[1].strip('"')), repr(v)


def test_strict_mode_names_the_line(spark):
    df = lines_df(spark, ["A,B", "broken"])
    with pytest.raises(ValueError, match="/f.txt:2"):
        require_well_formed(df)
    with pytest.raises(Exception, match="/f.txt:2"):
        parse_edges(df, on_malformed="fail").collect()


def test_reason_expression(spark):
    df = spark.createDataFrame([("",), ("x",), ("x,y",)], "value STRING")
    assert [r[0] for r in df.select(malformed_reason(F.col("value"))).collect()] == [
        "blank",
        "no_comma",
        None,
    ]
