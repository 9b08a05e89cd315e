"""Property tests: the text feed round-trips typed lines, and the cleaning is idempotent."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retail_kpi.operators import cleaning
from retail_kpi.schema import LINE_COLUMNS, ORDER_LINE_COLUMNS
from retail_kpi.sources import feed
from tests.rows import frame

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1, max_size=12).filter(
    lambda s: s not in feed.MISSING_TOKENS)
MONEY = st.integers(min_value=-10**7, max_value=10**7).map(lambda c: c / 100)
DATES = st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31))


@st.composite
def typed_line(draw, row_id):
    return (row_id, draw(TEXT), draw(DATES), draw(st.one_of(st.none(), DATES)), draw(TEXT),
            draw(st.one_of(st.none(), TEXT)), draw(TEXT), draw(TEXT), draw(TEXT), draw(TEXT), draw(TEXT),
            draw(TEXT), draw(st.integers(min_value=-5, max_value=50)),
            draw(st.one_of(st.none(), st.sampled_from([0.0, 0.05, 0.1, 0.15, 0.3, 0.3000001, -0.05, 1.2]))),
            draw(MONEY), draw(st.one_of(st.none(), MONEY)))


@st.composite
def text_lines(draw):
    n = draw(st.integers(min_value=1, max_value=12))
    lines = [draw(typed_line(i + 1)) for i in range(n)]
    texts = []
    for line in lines:
        cells = []
        for name, v in zip(LINE_COLUMNS, line):
            if v is None:
                cells.append(draw(st.sampled_from(["", "NA", "null", "NaN", "None", "#N/A"])))
            elif name == "quantity":
                cells.append(draw(st.sampled_from([str(v), f"{v}.0", f" {v} "])))
            elif name in ("discount", "sales", "profit"):
                cells.append(draw(st.sampled_from([repr(v), f" {v!r} "])))
            elif isinstance(v, dt.date):
                cells.append(v.isoformat())
            else:
                cells.append(str(v))
        texts.append(tuple(cells) + (f"file_{len(texts) % 3}.csv",))
    return lines, texts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=text_lines())
def test_feed_round_trip(spark, data):
    lines, texts = data
    schema = ", ".join(f"{c} string" for c in LINE_COLUMNS + ["source_file"])
    parsed = feed.load_sales_feed(spark.createDataFrame(texts, schema))
    got = sorted(tuple(r)[:16] for r in parsed.collect())
    assert got == sorted(lines)
    assert feed.quarantine(spark.createDataFrame(texts, schema)).count() == 0


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=20, unique=True).flatmap(
    lambda ids: st.tuples(*[typed_line(i) for i in ids])))
def test_cleaning_is_idempotent(spark, lines):
    stamp = dt.datetime(2025, 1, 1, 12, 0, 0)
    rows = [line + (stamp,) for line in lines] + [lines[0] + (stamp,)]
    once = cleaning.build_fact(frame(spark, rows))
    twice = cleaning.build_fact(once.select(*ORDER_LINE_COLUMNS))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == cleaning.cleaning_report(frame(spark, rows)).first().rows_out
