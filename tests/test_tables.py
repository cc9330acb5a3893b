"""Delimited tables: typed scans, external registration, file loads and managed appends."""

import glob
import os

import pytest

from helpers import as_multiset, duck
from quarry.plans import tables as P
from quarry.session import unique_name
from quarry.sources import delimited as D
from quarry.sources import managed as T

# Made-up employee lines covering each parsing decision.
LINES = [
    "1,Pat Example,31,clerk,7,Port Town,5000000000,6",
    '2,"Sam,old,clerk,7,Port Town,100,1',
    "3,\\N,25,,8",
    "4,Lee Sample,44,cook,8,Hill City,200,9,extra",
    "",
    "5,Ann, 7,cook,+8,Bay,12.5,4\r",
    "6,Bo,1e3,cook,99999999999,Bay,-3,0",
]


def parsed(spark, lines):
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")
    return {r.line_no: r for r in D.parse_delimited(df, keep=("line_no",)).collect()}


def test_typed_fields(spark):
    r = parsed(spark, LINES)
    assert (r[1].eid, r[1].ename, r[1].salary, r[1].yrsofexp) == (1, "Pat Example", 5000000000, 6)
    assert (r[2].ename, r[2].age, r[2].jobtype, r[2].storeid) == ('"Sam', None, "clerk", 7)
    assert (r[3].ename, r[3].age, r[3].jobtype, r[3].storeid) == (None, 25, "", 8)
    assert (r[3].storelocation, r[3].salary, r[3].yrsofexp) == (None, None, None)
    assert (r[4].storelocation, r[4].yrsofexp) == ("Hill City", 9)
    assert all(v is None for k, v in r[5].asDict().items() if k != "line_no")
    assert (r[6].eid, r[6].ename, r[6].age, r[6].storeid, r[6].salary, r[6].yrsofexp) == \
        (5, "Ann", None, None, None, None)
    assert (r[7].age, r[7].storeid, r[7].salary, r[7].yrsofexp) == (None, None, -3, 0)


def test_invalid_lines(spark):
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(LINES)], "line_no bigint, line string")
    got = {r.line_no: (r.reason, r.column) for r in D.invalid_lines(df, keep=("line_no",)).collect()}
    assert got == {2: ("bad_number", "age"), 3: ("field_count", None), 4: ("field_count", None),
                   5: ("field_count", None), 6: ("bad_number", "age"), 7: ("bad_number", "age")}


def _write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    paths = []
    for name, lines in files.items():
        path = os.path.join(folder, name)
        with open(path, "w", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
        paths.append(path)
    return paths


def test_external_table_is_idempotent_and_sees_new_files(spark, tmp_path):
    folder = str(tmp_path / "employee")
    _write_files(folder, {"a.csv": LINES[:3]})
    db = unique_name("t")
    first = D.register_external_table(spark, db, "employee", folder, database_location=str(tmp_path / "db"))
    again = D.register_external_table(spark, db, "employee", folder, database_location=str(tmp_path / "db"))
    assert first.count() == again.count() == 3
    _write_files(folder, {"b.csv": LINES[3:]})
    assert D.scan_table(spark, db, "employee").count() == len(LINES)
    assert db in [r[0] for r in D.list_databases(spark).collect()]
    assert os.path.exists(os.path.join(folder, "a.csv"))


def test_loads_append_files_in_order(spark, tmp_path):
    paths = _write_files(str(tmp_path / "in"), {"1.csv": LINES[:2], "2.csv": LINES[2:], "3.csv": LINES[:1]})
    got = P.load_staff_files(spark, paths)
    want = parsed(spark, LINES + LINES[:1])
    assert got.count() == len(want)
    assert sorted(r.eid for r in got.collect() if r.eid) == sorted(r.eid for r in want.values() if r.eid)


def test_many_files_share_loads(spark, tmp_path, monkeypatch):
    paths = _write_files(str(tmp_path / "in"), {f"{k}.csv": [f"{k},Made Up"] for k in range(10, 17)})
    loads, load = [], D.load_files
    monkeypatch.setattr(P, "LOADS", 3)
    monkeypatch.setattr(D, "load_files", lambda *a: (loads.append(a[-1]), load(*a)))
    assert sorted(r.eid for r in P.load_staff_files(spark, paths).collect()) == list(range(10, 17))
    assert [p for some in loads for p in some] == sorted(paths) and len(loads) == 3


def test_staff_jobs_match_expected_sql(spark, odd):
    for name, sql in [("read_staff_delimited", P.READ_STAFF_DELIMITED_SQL),
                      ("staff_invalid_lines", P.STAFF_INVALID_LINES_SQL)]:
        got = getattr(P, name)(spark, odd).collect()
        assert as_multiset(got) == as_multiset(duck(odd, ["staff_lines"], sql)), name
    got = P.staff_duplicate_lines(spark, odd).collect()
    assert as_multiset(got) == as_multiset(duck(odd, ["staff_lines"], P.STAFF_DUPLICATE_LINES_SQL))
    got = P.staff_by_store_job(spark, odd).collect()
    assert as_multiset(got, 6) == as_multiset(duck(odd, ["staff_lines"], P.STAFF_BY_STORE_SQL), 6)


@pytest.mark.parametrize("sep", ["\t", "\x01"])
def test_managed_table_files_hold_one_joined_line(spark, sep):
    db = unique_name("m")
    spark.sql(f"CREATE DATABASE {db}")
    name = f"{db}.experiments"
    T.create_managed_table(spark, name, sep=sep)
    row = spark.createDataFrame([(1, "trial", "alpha", "2025-01-02", "ok")],
                                "id int, experiment_name string, subject string, date string, result string")
    T.append_rows(row, name, P.TRIAL_NAMES)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    text = "".join(open(p).read() for p in glob.glob(location.replace("file:", "") + "/part-*"))
    assert text == sep.join(["1", "trial", "alpha", "2025-01-02", "ok"]) + "\n"
    T.append_rows(row, name, P.TRIAL_NAMES)
    assert spark.table(name).count() == 2
    with pytest.raises(Exception):
        T.create_managed_table(spark, name, sep=sep)
    spark.sql(f"DROP TABLE {name}")
    assert not os.path.exists(location.replace("file:", ""))


def test_nulls_are_written_as_backslash_n(spark):
    db = unique_name("m")
    spark.sql(f"CREATE DATABASE {db}")
    name = f"{db}.experiments"
    T.create_managed_table(spark, name)
    row = spark.createDataFrame([(None, "trial", None, "", " x ")],
                                "id int, experiment_name string, subject string, date string, result string")
    T.append_rows(row, name, P.TRIAL_NAMES)
    r = spark.table(name).first()
    assert (r.id, r.experiment_name, r.subject, r.result) == (None, "trial", None, " x ")
    assert r.date in ("", None)


def _empty_as_null(rows):
    return as_multiset([tuple(None if v == "" else v for v in r) for r in rows])


def test_trial_jobs_match_expected_sql(spark, odd):
    want = as_multiset(duck(odd, ["trial_rows"], P.APPEND_TRIAL_ROWS_SQL))
    for name in ["append_trial_rows", "trial_append_once"]:
        assert _empty_as_null(getattr(P, name)(spark, odd).collect()) == want, name
    assert P.create_trial_table(spark, odd).count() == 0


def test_batches_land_once_across_reruns(spark, odd):
    rows = spark.read.parquet(f"{odd}/trial_rows.parquet")
    ok, _ = T.split_writable(rows, P.TRIAL_NAMES)
    db = unique_name("m")
    spark.sql(f"CREATE DATABASE {db}")
    table = T.BatchTable(spark, f"{db}.batches")
    table.append(ok.where("batch_id < 2"))
    # A run that stopped before it was recorded left one row of its batches behind.
    spark.sql(f"INSERT INTO {db}.batches PARTITION (run = 1) VALUES (1, 'half', 'a', 'batch', 'x')")
    assert table.read().count() == ok.where("batch_id < 2").count()
    assert table.append(ok) == ok.where("batch_id >= 2").select("batch_id").distinct().count()
    assert table.append(ok) == 0
    assert _empty_as_null(table.read().collect()) == _empty_as_null(ok.select(*P.TRIAL_NAMES).collect())


# Made-up values that a text format could take for markup, null or an escape.
MARKUP = [(1, 'say "hi"', "a\x00b", "\\ back", "# no comment"), (2, "\\N", None, "\\\\N", "ends in \\"),
          (3, "\\\\", "\\n", "N\\N", "\\\\\\")]
TRIAL_SCHEMA = "id int, experiment_name string, subject string, date string, result string"


def test_managed_values_come_back_as_they_were(spark):
    db = unique_name("m")
    spark.sql(f"CREATE DATABASE {db}")
    T.create_managed_table(spark, f"{db}.experiments")
    T.append_rows(spark.createDataFrame(MARKUP, TRIAL_SCHEMA), f"{db}.experiments", P.TRIAL_NAMES)
    assert sorted(map(tuple, T.scan_managed_table(spark, f"{db}.experiments").collect())) == MARKUP
    batches = T.BatchTable(spark, f"{db}.batches")
    batches.append(spark.createDataFrame([(*r, r[0]) for r in MARKUP], TRIAL_SCHEMA + ", batch_id bigint"))
    assert sorted(map(tuple, batches.read().collect())) == MARKUP


def test_the_whole_table_job_puts_rows_that_cannot_be_stored_aside(spark, tmp_path, monkeypatch):
    rows = [(n, n % 2, *r) for n, r in enumerate([*MARKUP, (4, "tab\there", "", "", ""), (5, "x", "line\nbreak", "", "")])]
    (spark.createDataFrame(rows, f"row_id bigint, batch_id bigint, {TRIAL_SCHEMA}").write.parquet(f"{tmp_path}/trial_rows.parquet"))
    asides = []
    fresh_dir = P.fresh_dir
    monkeypatch.setattr(P, "fresh_dir", lambda s, name: asides.append(fresh_dir(s, name)) or asides[-1])
    assert sorted(map(tuple, P.trial_managed_table(spark, str(tmp_path)).collect())) == MARKUP
    rejected = spark.read.parquet(next(p for p in asides if "rejected" in p))
    assert sorted((r.row_id, r.experiment_name) for r in rejected.collect()) == [(3, "tab\there"), (4, "x")]


def test_master_table_keeps_the_last_usable_line(spark, tmp_path):
    # Made-up lines of two files; the later one updates employee 1 and has unusable lines.
    lines = [("a", 1, "1,Pat,31,clerk,7,Port,500,6"), ("a", 2, "2,Sam,\\N,,7,Port,,1"), ("b", 1, "1,\\N,32,cook,7,Port,500,6"),
             ("b", 2, "1,Pat,33,cook,7,Port,500"), ("b", 3, "\\N,Lee,33,cook,7,Port,500,1"), ("b", 4, "2,Sam,x,cook,7,Port,500,1")]
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(f"{tmp_path}/staff_lines.parquet")
    got = P.staff_master_table(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [(1, None, 32, "cook", 7, "Port", 500, 6), (2, "Sam", None, "", 7, "Port", None, 1)]


def test_a_table_is_not_created_twice(spark):
    name = unique_name("copy")
    T.create_table_from(spark.range(3), name)
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        T.create_table_from(spark.range(5), name)
    assert spark.table(name).count() == 3
