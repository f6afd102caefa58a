"""The CSV jobs against a plain character-by-character reading of the same
delivered lines: per file, the reject report, the quarantined lines with
their reasons, the coupon month check and the rows each full load stores."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from tillbook.plans import jobs
from tillbook.streaming import coupons as stream_coupons

# Target fields by position: (name, kind, max_length).
FIELDS = {
    "stores.csv": [("plant", "text", 4), ("txt", "text", None)],
    "promo_types.csv": [("promo_type", "text", 4), ("text", "text", None)],
    "promos.csv": [("promo_id", "text", None), ("promo_name", "text", 20),
                   ("promo_type", "text", 4), ("material", "long", None),
                   ("promo_size", "long", None)],
    "coupons.csv": [("plant", "text", 4), ("calday", "date", None), ("coupon_num", "text", 20),
                    ("coupon_promo", "text", None), ("material", "long", None),
                    ("billnum", "long", None)],
}
LOAD_JOBS = {"stores.csv": jobs.load_stores_full, "promo_types.csv": jobs.load_promo_types_full,
             "promos.csv": jobs.load_promos_full, "coupons.csv": jobs.load_coupons_full}


def split_line(line):
    """Fields of one line and whether a quote is left open.  A field is
    None when it is empty and was never quoted."""
    fields, cur, quoted, in_quotes, i = [], [], False, False, 0
    while i < len(line):
        ch = line[i]
        if in_quotes:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                cur.append(ch)
        elif ch == '"':
            in_quotes = quoted = True
        elif ch == ";":
            fields.append("".join(cur) if cur or quoted else None)
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur) if cur or quoted else None)
    return fields, in_quotes


def convert(value, kind, max_length):
    """(typed value, reason or None)."""
    if value is None:
        return None, None
    if kind == "long":
        s = value.strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+", s) or not -2**63 <= int(s) < 2**63:
            return None, "bad_number"
        return int(s), None
    if kind == "date":
        s = value.strip(" ")
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
                raise ValueError(s)
            return dt.date.fromisoformat(s), None
        except ValueError:
            return None, "bad_date"
    if max_length is not None and len(value) > max_length:
        return None, "too_long"
    return value, None


def read_line(line, fields):
    """(typed row, reason or None) of one data line."""
    raw, open_quote = split_line(line or "")
    if open_quote:
        return None, "unterminated_quote"
    if len(raw) != len(fields):
        return None, "field_count"
    row = []
    for value, (_, kind, max_length) in zip(raw, fields):
        typed, reason = convert(value, kind, max_length)
        if reason:
            return None, reason
        row.append(typed)
    return tuple(row), None


def brute_force(folder):
    table = pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
    by_file = {}
    for r in table:
        by_file.setdefault(r["file_name"], []).append(r)
    out = {}
    for name, rows in by_file.items():
        if name not in FIELDS:
            continue
        rows.sort(key=lambda r: r["line_no"])
        good, bad = [], []
        for r in rows[1:]:
            row, reason = read_line(r["line"], FIELDS[name])
            if reason:
                bad.append((name, r["line_no"], r["line"], reason))
            else:
                good.append(row)
        out[name] = (good, bad)
    return out


def multiset(rows):
    out = {}
    for r in rows:
        out[tuple(r)] = out.get(tuple(r), 0) + 1
    return out


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def expected(folder):
    return brute_force(folder)


@pytest.mark.parametrize("line,fields,open_quote", [
    ('a;b', ["a", "b"], False),
    ('"";', ["", None], False),
    ('"x;""y""";z', ['x;"y"', "z"], False),
    ('ab"c;d"e', ["abc;de"], False),
    ('"open;x', None, True),
    ("", [None], False),
])
def test_brute_force_reader(line, fields, open_quote):
    got, is_open = split_line(line)
    assert is_open == open_quote
    if not open_quote:
        assert got == fields


def test_reject_report(spark, folder, expected):
    got = {r.file_name: tuple(r)[1:] for r in jobs.csv_reject_report(spark, folder).collect()}
    want = {name: (len(g) + len(b), len(g), len(b), len(b) < 10)
            for name, (g, b) in expected.items()}
    assert got == want


def test_rejected_lines(spark, folder, expected):
    got = multiset(tuple(r) for r in jobs.csv_rejected_lines(spark, folder).collect())
    want = multiset(row for _, bad in expected.values() for row in bad)
    assert got == want


def test_coupon_month_check(spark, folder, expected):
    good = expected.get("coupons.csv", ([], []))[0]
    want = {}
    for row in good:
        month = row[1].strftime("%Y-%m") if row[1] else None
        want[month] = want.get(month, 0) + 1
    got = {r.month: (r.n_rows, r.in_bounds)
           for r in jobs.coupon_date_bounds_check(spark, folder).collect()}
    assert got == {m: (n, m in ("2021-01", "2021-02")) for m, n in want.items()}


@pytest.mark.parametrize("file_name", list(LOAD_JOBS))
def test_full_load_stores_good_lines(spark, folder, expected, file_name, scratch):
    good, bad = expected[file_name]
    months_ok = all(r[1] and dt.date(2021, 1, 1) <= r[1] < dt.date(2021, 3, 1)
                    for r in good) if file_name == "coupons.csv" else True
    if len(bad) >= 10 or not months_ok:
        with pytest.raises(Exception):
            LOAD_JOBS[file_name](spark, folder, warehouse=scratch).collect()
        return
    got = LOAD_JOBS[file_name](spark, folder, warehouse=scratch).collect()
    assert multiset(tuple(r) for r in got) == multiset(good)


def test_streamed_coupon_ingest_equals_reader(spark, folder, expected, scratch):
    """Streaming the delivered lines stores the same good rows and
    quarantines the same lines as reading the whole file at once."""
    good, bad = expected["coupons.csv"]
    work = f"{scratch}/stream"
    got = stream_coupons.file_ingest(spark, folder, work=work).collect()
    assert multiset(tuple(r) for r in got) == multiset(good)
    _, quarantined = stream_coupons.ingested(spark, work)
    got_bad = quarantined.select("file_name", "line_no", "line").collect()
    assert multiset(tuple(r) for r in got_bad) == multiset(b[:3] for b in bad)
