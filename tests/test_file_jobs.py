"""Raw files to reports, alerts from the stream, and refund risks, on files and orders made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from tallyspark.config import MATERIAL_HEADERS
from tallyspark.operators import orders as O
from tallyspark.operators import refund_risk as K
from tallyspark.plans import files_job as J
from tallyspark.plans import orders_job as OJ
from tallyspark.sources import exports as E
from tallyspark.streaming import alerts_stream as A

from .test_jobs import T1, T2, _line, _sorted, _tables
from .test_order_rules import DOUYIN_HEADER, ROWS_SCHEMA, UPLOAD_SCHEMA, _shops


def csv_file(rows, encoding="utf-8", delimiter=",") -> bytes:
    text = io.StringIO()
    csv.writer(text, delimiter=delimiter).writerows(rows)
    return text.getvalue().encode(encoding)


def workbook(sheets: dict[str, list]) -> bytes:
    """Sheets in the workbook's order, by the name of their file."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        listed = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r-{n}"/>' for i, n in enumerate(sheets, 1))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r-{n}" Target="worksheets/{n}.xml"/>' for n in sorted(sheets))
        zf.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        for n, rows in sheets.items():
            cells = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in row) + "</row>" for row in rows)
            zf.writestr(f"xl/worksheets/{n}.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()


def test_csv_is_cut_between_records_only():
    rng = random.Random(1)
    pieces = ["a", '"x\ny"', '"q""\n"', "", "退款", "1,2"]
    for ending in ("\n", "\r\n"):
        rows = ["h1,h2", *(",".join(rng.choices(pieces, k=2)) if rng.random() < 0.8 else "" for _ in range(200))]
        data = ending.join(rows).encode() + b"\n"
        want = [r for r in csv.reader(io.StringIO(data.decode(), newline="")) if r]
        for block in (7, 64, 10_000):
            ranges = E.record_ranges((data[i : i + block] for i in range(0, len(data), block)), most=50)
            assert ranges[0][0] == 0 and ranges[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
            got = []
            for begin, end, first in ranges:
                assert first == len(got)
                got += [r for r in csv.reader(io.StringIO(data[begin:end].decode(), newline="")) if r]
            assert got == want and (len(ranges) > 5 or block == 10_000)


def test_first_sheet_is_the_one_listed_first():
    data = workbook({"sheet2": [["a"], ["1"]], "sheet1": [["b"]]})
    assert list(E.workbook_rows(io.BytesIO(data))) == [["a"], ["1"]]


def test_refund_report_from_files_equals_the_tables(spark, tmp_path, scratch):
    uploads, rows, shops = _tables(spark)
    uploads = uploads.unionByName(spark.createDataFrame([(5, "b5", "douyin", "other", T2, T2, "e.csv", "csv", DOUYIN_HEADER)], UPLOAD_SCHEMA))
    direct = _sorted(OJ.ingest_order_uploads(spark, uploads, rows, shops, f"{scratch}/direct"))
    folder = tmp_path / "files"
    folder.mkdir()
    lines = {}
    for r in rows.orderBy("upload_id", "row_no").collect():
        lines.setdefault(r.upload_id, []).append(list(r.cells))
    styles = {1: ("utf-8", ","), 3: ("gb18030", "\t"), 4: ("utf-8-sig", ","), 5: ("utf-8", ",")}
    for n in range(1, 6):
        table = [DOUYIN_HEADER, *lines.get(n, [])]
        (folder / f"u{n}.{'xlsx' if n == 2 else 'csv'}").write_bytes(workbook({"sheet1": table}) if n == 2 else csv_file(table, *styles[n]))
    name = F.concat(F.lit("u"), "upload_id", F.when(F.col("upload_id") == 2, ".xlsx").otherwise(".csv")).alias("file_name")
    manifest = uploads.select(name, "upload_id", "batch_id", "platform", "shop_name", "measured_at")
    for _ in range(2):
        report = J.refund_report_from_files(spark, manifest, str(folder), shops, f"{scratch}/files")
        assert _sorted(OJ.stored_snapshots(spark, f"{scratch}/files")) == direct
        assert report.agg(F.sum("paid_count")).first()[0] == 3
    verdicts = {r.upload_id: r.status for r in OJ.stored_audit(spark, f"{scratch}/files").collect()}
    assert verdicts == {1: "accepted", 2: "accepted", 3: "replay", 4: "unknown_platform", 5: "empty_time_column"}
    assert {r.upload_id for r in OJ.stored_quarantine(spark, f"{scratch}/files").collect()} == {4, 5}


def test_material_file_without_a_measure_is_rejected_whole(spark, tmp_path, scratch):
    header = list(MATERIAL_HEADERS.values())
    cells = ["n", "7200000000000000001", "", "", "", "", "t", "1,000.5", "1", "1", "1", "2"]
    (tmp_path / "m1.csv").write_bytes(csv_file([header, cells]))
    turned = [header[::-1], [*cells[-1:0:-1], "new"]]
    (tmp_path / "m2.xlsx").write_bytes(workbook({"sheet1": turned}))
    less = [c for n, c in enumerate(cells) if header[n] != "整体消耗"]
    (tmp_path / "m3.csv").write_bytes(csv_file([[h for h in header if h != "整体消耗"], less], "gb18030", "\t"))
    days = [dt.datetime(2026, 3, n) for n in (1, 2, 3)]
    manifest = spark.createDataFrame([(f, f[:2], d, f) for f, d in zip(["m1.csv", "m2.xlsx", "m3.csv"], days)], "file_name string, batch_id string, upload_time timestamp_ntz, original_filename string")
    for _ in range(2):
        rows = J.material_report_from_files(spark, manifest, str(tmp_path), f"{scratch}/stored").collect()
        assert [(r.material_id, r.material_name, r.baseline_batch_id, r.current_total_cost, r.diff_total_cost) for r in rows] == [("7200000000000000001", "new", "m1", 1000.5, 0.0)]
    rejects = spark.read.parquet(f"{scratch}/stored/material_rejects").collect()
    assert [(r.batch_id, r.missing) for r in rejects] == [("m3", ["整体消耗"])]


def test_alerts_come_once_across_restarts(spark, scratch, monkeypatch):
    refund = {"refund": "退款成功"}
    batches = {
        1: [_line("o1", "2026-03-09", **refund), _line("o2", "2026-03-09", **refund)],
        2: [_line("o1", "2026-03-09", **refund), _line("o2", "2026-03-09"), _line("o3", "2026-03-08", **refund)],
        3: [_line("o1", "2026-03-09"), _line("o3", "2026-03-08")],
    }
    hour = dt.timedelta(hours=1)
    uploads = spark.createDataFrame([(n, f"b{n}", "douyin", "other", T1 + n * hour, T2 + n * hour, "f", "csv", DOUYIN_HEADER) for n in batches], UPLOAD_SCHEMA)
    rows = spark.createDataFrame([(n, i + 1, c) for n, of in batches.items() for i, c in enumerate(of)], ROWS_SCHEMA)
    rows.write.partitionBy("upload_id").parquet(f"{scratch}/lines")
    places = [f"{scratch}/{p}" for p in ("landing", "lines")], [f"{scratch}/{p}" for p in ("wh", "ckpt")]

    def run():
        return A.stream_refund_alerts(spark, *places[0], _shops(spark), *places[1], files_per_batch=1)

    # The second upload comes first; the run breaks off after its alerts were written, and starts again.
    uploads.where("upload_id = 2").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    write = A.write_partitions

    def broken(*args, **kwargs):
        write(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(A, "write_partitions", broken)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(A, "write_partitions", write)
    assert {(r.order_date.day, r.batch_id) for r in run().collect()} == {(9, "b2"), (8, "b2")}
    uploads.where("upload_id <> 2").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    want = {(9, "b1", 100.0, 45.0, T2 + hour), (8, "b2", 100.0, 45.0, T2 + 2 * hour)}
    for _ in range(2):
        got = run().collect()
        assert len(got) == 2 and {(r.order_date.day, r.batch_id, r.total_pct, r.threshold, r.alerted_at) for r in got} == want


def test_refund_risk_learns_from_earlier_orders_only(spark, capsys):
    rng, rows = random.Random(8), []
    day = dt.datetime(2026, 1, 1)
    for n in range(900):
        sku, placed = rng.choice(["6050", "6301"]), day + dt.timedelta(days=n // 15)
        end = "退款成功" if rng.random() < (0.6 if sku == "6050" else 0.1) else "无"
        for after, status, claim in ((1, "待发货", "无"), (25, "已完成", end)):
            at = placed + dt.timedelta(days=after)
            rows.append((at.strftime("b%m%d"), n, f"o{n}", "p", "s", sku, status, claim, "t", "t" if after > 1 else "", placed.date(), at))
    columns = "batch_id string, row_no int, order_id string, platform string, shop_name string, sku_code string, order_status string, refund_status string, pay_time string, ship_time string, order_date date, update_at timestamp_ntz"
    detail = spark.createDataFrame(rows, columns)
    as_of = K.halfway(detail)
    scored = K.refund_risk(O.reportable_orders(detail), as_of)
    capsys.readouterr()
    scored.explain()
    assert "Aggregate" not in capsys.readouterr().out, "scoring gathers the orders from their lines again"
    got = scored.collect()
    refunded, completed = ([r.refund_risk for r in got if r.outcome == o] for o in ("refunded", "completed"))
    assert len(refunded) > 50 and len(refunded) + len(completed) == len(got) and all(0 <= r.refund_risk <= 1 for r in got)
    above = sum((a > b) + (a == b) / 2 for a in refunded for b in completed) / len(refunded) / len(completed)
    assert above > 0.6
    # What is measured later changes outcomes, never scores.
    before = O.reportable_orders(detail.where(F.col("update_at") <= F.lit(as_of)))
    earlier = {r.order_id: r for r in K.refund_risk(before, as_of).collect()}
    assert earlier.keys() == {r.order_id for r in got} and all(earlier[r.order_id].refund_risk == pytest.approx(r.refund_risk) and earlier[r.order_id].outcome is None for r in got)
    assert K.refund_risk(O.reportable_orders(detail.limit(0)), None).collect() == []


def test_small_csv_files_are_parsed_by_several_tasks(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.csv").write_bytes(csv_file([["a"], [i]]))
    found = E.read_csv_exports(spark, str(tmp_path)).select("cells", F.spark_partition_id().alias("task")).collect()
    assert sorted(int(r.cells[0]) for r in found) == list(range(40))
    assert len({r.task for r in found}) > 4


def test_headers_can_stand_in_row_0_alone(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(csv_file([["\ufeffx ", "y"], [1, 2], [3, 4]]))
    (tmp_path / "b.xlsx").write_bytes(workbook({"s": [[" x", "y"], [5, 6]]}))
    found = E.read_exports(spark, str(tmp_path), headers="only").select("row_no", "header", "cells").collect()
    assert [r.header for r in found if r.row_no == 0] == [["x", "y"]] * 2
    assert sorted((r.header, r.cells) for r in found if r.row_no) == [(None, ["1", "2"]), (None, ["3", "4"]), (None, ["5", "6"])]
