"""The ingest on made-up files: by each file's own header, with bad files set aside."""

import datetime as dt
import os
import tracemalloc

import pytest

from tillrecon.sources import landing as landing_module
from tillrecon.sources.landing import ingest, loaded_files, refresh
from tillrecon.sources.tables import Tables
from tillrecon.sources.tills import merge_tenders
from tillrecon.sources.workbook import MASTER_SHEETS, MissingColumn, read_xlsx

from test_sources import write_xlsx


def _master(path, without=None):
    sheets = []
    for n in range(15):
        row, key, store = MASTER_SHEETS.get(n, (1, "a", "b"))
        names = [c for c in (key, store) if c != without]
        sheets.append((f"S{n}", [["Mapping"]] * (row - 1) + [names, ["T1", "Mall Rd"][: len(names)]]))
    write_xlsx(str(path / "master" / "map.xlsb"), sheets)


def _wallet(path, name, text):
    folder = path / "wallet" / "2023-12-28"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode("latin-1"))


def test_files_are_read_by_their_own_header(spark, tmp_path):
    landing = tmp_path / "landing"
    _master(landing)
    _wallet(landing, "a.csv", "original_mid,transaction_date,amount,Café,amount\n'M1',t1,'1,5',x,9\n'M1',t1,\"1,5\",,9\n")
    _wallet(landing, "b.csv", "amount,original_mid,transaction_date,\n2.5, M2 ,t2,\n,,t3,\n")
    _wallet(landing, "c.csv", "amount,Original_MID,transaction_date\n3,M3,t3\n")
    _wallet(landing, "d.txt", "amount,original_mid,transaction_date\n4,M4,t4\n")
    _wallet(landing, "e.csv", "")
    t = ingest(spark, str(landing), str(tmp_path / "tables"), root=str(tmp_path))
    lines = {(r.src_file[-5:], r.original_mid, r.transaction_date, r.amount) for r in t.wallet_payments.collect()}
    assert lines == {
        ("a.csv", "'M1'", "t1", "'1"), ("a.csv", "'M1'", "t1", "1,5"), ("b.csv", " M2 ", "t2", "2.5"), ("b.csv", None, "t3", None),
    }
    listed = {r.file_name: r for r in t.landing_files.collect()}
    assert set(listed) == {"a.csv", "b.csv", "c.csv", "d.txt", "e.csv", "map.xlsb"}
    assert listed["c.csv"].header_cells == ["amount", "Original_MID", "transaction_date"]
    assert listed["b.csv"].load_date == dt.date(2023, 12, 28) and listed["b.csv"].feed == "wallet"
    rejected = {(r.path[-5:], r.check): r.missing for r in t.read("rejected_files").collect()}
    assert rejected == {
        ("c.csv", "header"): ["original_mid"], ("d.txt", "extension"): None,
        ("e.csv", "header"): ["original_mid", "transaction_date", "amount"],
    }
    assert t.card_a_settlements.count() == 0 and t.master_map.where("store = 'Mall Rd'").count() == 4


def test_a_mapping_sheet_without_its_store_column_fails(spark, tmp_path):
    landing = tmp_path / "landing"
    _master(landing, without="Store Locations")
    with pytest.raises(MissingColumn, match="Store Locations"):
        ingest(spark, str(landing), str(tmp_path / "tables"))


HEAD = "original_mid,transaction_date,amount\n"


@pytest.fixture
def wallet_folder(spark, tmp_path):
    """A landing folder of wallet files, and a run over it that returns what it did and what the table holds."""
    landing, out = tmp_path / "landing", str(tmp_path / "tables")

    def put(name: str, text: str | None, day: str = "2023-12-28") -> str:
        path = landing / "wallet" / day / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.unlink() if text is None else path.write_text(text)
        return str(path)

    def run() -> tuple[set, list]:
        done = {(r.path[-5:], r.status, r.lines_loaded, r.lines_replaced) for r in refresh(spark, str(landing), out).collect()}
        return done, sorted((r.src_file[-5:], r.original_mid) for r in Tables(spark, out).wallet_payments.collect())

    return put, run, out


def test_unchanged_files_stay_unread(wallet_folder):
    put, run, _ = wallet_folder
    kept = put("a.csv", HEAD + "A,t,1\n")
    put("b.csv", HEAD + "B,t,1\nB,t,1\n")
    assert run() == ({("a.csv", "new", 1, 0), ("b.csv", "new", 2, 0)}, [("a.csv", "A"), ("b.csv", "B"), ("b.csv", "B")])
    # Other content behind the same size and time shows that the file isn't opened again.
    before = os.stat(kept)
    put("a.csv", HEAD + "X,t,1\n")
    os.utime(kept, ns=(before.st_atime_ns, before.st_mtime_ns))
    put("b.csv", HEAD + "C,t,1\n")
    put("c.csv", HEAD + "D,t,1\n", "2023-12-29")
    assert run() == ({("b.csv", "changed", 1, 2), ("c.csv", "new", 1, 0)}, [("a.csv", "A"), ("b.csv", "C"), ("c.csv", "D")])
    assert run() == (set(), [("a.csv", "A"), ("b.csv", "C"), ("c.csv", "D")])


def test_lines_go_with_their_file(wallet_folder):
    put, run, _ = wallet_folder
    for name, day in (("a.csv", "2023-12-27"), ("b.csv", "2023-12-28"), ("c.csv", "2023-12-29"), ("d.csv", "2023-12-29")):
        put(name, HEAD + "M,t,1\n", day)
    run()
    put("a.csv", None, "2023-12-27")  # its date has no other file
    put("c.csv", "mid,amount\nM,1\n", "2023-12-29")  # now lacks its columns
    assert run() == ({("a.csv", "gone", 0, 1), ("c.csv", "rejected", 0, 0)}, [("b.csv", "M"), ("d.csv", "M")])
    put("b.csv", HEAD.strip() + ",Fee\nM,t,1,2\n")  # a column that the table lacks
    done, lines = run()
    assert done == {("b.csv", "changed", 1, 1)} and lines == [("b.csv", "M"), ("d.csv", "M")]
    put("b.csv", None)
    put("d.csv", HEAD, "2023-12-29")
    assert run() == ({("b.csv", "gone", 0, 1), ("d.csv", "changed", 0, 1)}, [])
    put("d.csv", HEAD + "N,t,1\n", "2023-12-29")
    assert run() == ({("d.csv", "changed", 1, 0)}, [("d.csv", "N")])


def test_a_run_after_a_stop_loads_each_file_once(spark, wallet_folder, monkeypatch):
    put, run, out = wallet_folder
    put("a.csv", HEAD + "A,t,1\n")
    put("b.csv", HEAD + "B,t,1\n")
    run()
    put("b.csv", HEAD + "C,t,1\nC,t,1\n")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(landing_module, "_replace", stop)  # after the lines, before the record
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    monkeypatch.undo()
    assert {r.status for r in loaded_files(spark, out).collect()} == {"not loaded"}
    done, lines = run()
    assert {d[0] for d in done} == {"a.csv", "b.csv"} and lines == [("a.csv", "A"), ("b.csv", "C"), ("b.csv", "C")]


def test_only_tenders_of_the_last_posting_day_on_are_read_again(spark, tmp_path):
    # Made-up tenders. A changed amount of an earlier day shows that this day isn't read again.
    at = lambda day, hour: dt.datetime(2023, 12, day, hour)
    table = lambda rows: spark.createDataFrame(rows, "tender_id bigint, base_amt int, posted_at timestamp_ntz")
    merge = lambda rows: sorted((r.tender_id, r.base_amt) for r in merge_tenders(spark, table(rows), str(tmp_path)).collect())
    assert merge([]) == []
    first = [(1, 10, at(1, 9)), (2, 20, at(2, 9))]
    assert merge(first) == [(1, 10), (2, 20)]
    assert merge([(1, 99, at(1, 9)), (2, 20, at(2, 9)), (3, 30, at(2, 9)), (4, 40, at(5, 0))]) == [(1, 10), (2, 20), (3, 30), (4, 40)]
    assert merge([(4, 40, at(5, 0))]) == [(1, 10), (2, 20), (3, 30), (4, 40)]


def test_a_large_sheet_is_read_row_by_row(tmp_path):
    write_xlsx(str(tmp_path / "large.xlsx"), [("S", [[f"text {i}", i, "x" * 50] for i in range(60_000)])])
    content = (tmp_path / "large.xlsx").read_bytes()
    tracemalloc.start()
    count = sum(1 for _ in read_xlsx("p", content))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 60_000 and peak < len(content) + 4_000_000
