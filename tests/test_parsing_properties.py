"""Generated inputs for the cell splitter and the money parser, checked against Python's own readers."""

from __future__ import annotations

import csv
import io
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermend.functions.money import coerce_amount, to_money
from ledgermend.sources.exports import _cells

CELL = st.text(alphabet=st.sampled_from(list('ab 1.,"-#')), max_size=8)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(CELL, min_size=1, max_size=6), min_size=1, max_size=40))
def test_cells_match_the_csv_module(spark, rows):
    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["cells"] for r in df.select("i", _cells(F.col("line")).alias("cells")).collect()}
    for i, line in enumerate(lines):
        expected = [c.strip() for c in next(csv.reader([line]))] if line else [""]
        assert got[i] == expected, (line, got[i], expected)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.decimals(min_value=-10**12, max_value=10**12, places=2, allow_nan=False), min_size=1, max_size=50))
def test_money_text_round_trips_exactly(spark, values):
    texts = [(i, f" {v} ") for i, v in enumerate(values)] + [(len(values), ""), (len(values) + 1, "#VALUE!")]
    df = spark.createDataFrame(texts, "i int, t string")
    value, junk = coerce_amount(F.col("t"))
    got = {r["i"]: (r["m"], r["v"], r["j"]) for r in df.select("i", to_money(F.col("t")).alias("m"),
                                                                 value.alias("v"), junk.alias("j")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (v, v, False)
    assert got[len(values)] == (None, Decimal("0.00"), False)
    assert got[len(values) + 1] == (None, None, True)
