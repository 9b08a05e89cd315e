"""Quality audits against brute-force versions on hand-built rows."""

import datetime as dt

from retail_kpi.operators import quality
from retail_kpi.schema import LINE_COLUMNS
from tests.rows import frame, line


def brute_force_resends(rows):
    versions = {}
    for r in set(rows):
        versions.setdefault(r[0], []).append(r)
    out = set()
    for vs in versions.values():
        vs.sort(key=lambda r: r[16])
        for old, new in zip(vs, vs[1:]):
            changed = [c for i, c in enumerate(LINE_COLUMNS) if i > 0 and old[i] != new[i]]
            if changed:
                out.add((new[0], old[16], new[16], old[15], new[15], old[14], new[14], tuple(changed)))
    return out


def test_resend_corrections_with_a_line_sent_many_times(spark):
    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    rows = []
    for k in range(12):
        # One line delivered twelve times over five days: some same-day re-sends, some changed values.
        ts = base + dt.timedelta(days=k // 3, hours=k % 3)
        rows.append(line(1, profit=10.0 + (k // 2), sales=100.0 if k < 7 else 90.0, extract_ts=ts))
    rows.append(rows[4])  # an exact copy is one version
    rows += [line(2, extract_ts=base), line(2, extract_ts=base + dt.timedelta(days=9)),
             line(3, city=None, extract_ts=base), line(3, city="Fenmoor", extract_ts=base + dt.timedelta(days=2))]
    got = {(r.row_id, r.old_extract_ts, r.new_extract_ts, r.old_profit, r.new_profit, r.old_sales, r.new_sales,
            tuple(r.changed_columns)) for r in quality.resend_corrections(frame(spark, rows)).collect()}
    assert got == brute_force_resends(rows)
    assert any(r[0] == 3 and r[7] == ("city",) for r in got)
