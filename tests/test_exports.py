"""Export parsing, quarantine, merge and history on small files built here."""

from __future__ import annotations

import datetime as dt

from textlab.operators import snapshots as SN
from textlab.sources import csv_exports as CE

HEADER = "article_id,start,end,answered,votes,category,title,content"
REORDERED = "votes,article_id,title,content,category,answered,end,start"

# Made-up export files for the test: a byte-order mark, CR LF endings, quoted line
# breaks and doubled quotes, reordered headers and one malformed record per rule.
FILE_1 = ("﻿" + HEADER + "\r\n"
          '1,2025-01-01,2025-01-31,0,150,교통,"제목 ""하나""","본문\r\n둘째 줄"\r\n'
          '2,2025-01-02,,1,300,복지,,\r\n'
          '3,2025-01-03,2025-02-02,0,"1,234",교통,t,c\r\n'
          '4,2025-02-30,2025-03-01,0,10,교통,t,c\r\n'
          '5,2025-01-05,2025-13-01,0,10,교통,t,c\r\n'
          '6,2025-01-06,2025-02-05,2,10,교통,t,c\r\n'
          'x7,2025-01-07,2025-02-06,0,10,교통,t,c\r\n'
          '8,2025-01-08,2025-02-07,0,10\r\n')
FILE_2 = (REORDERED + "\n"
          '500,1,새 제목,새 본문,교통,1,2025-01-31,2025-01-01\n'
          '20,9,"끝나지 않는\n')


def exports(spark):
    rows = [(1, "a.csv", dt.datetime(2025, 2, 1), FILE_1), (2, "b.csv", dt.datetime(2025, 3, 1), FILE_2)]
    return spark.createDataFrame(rows, "export_id long, file_name string, exported_at timestamp, body string")


def test_records_and_rejects(spark):
    checked = CE.checked_records(CE.raw_records(exports(spark))).cache()
    valid = {(r.export_id, r.record_no): r for r in CE.valid_records(checked).collect()}
    rejects = {(r.export_id, r.record_no): r.reason for r in CE.rejected_records(checked).collect()}
    assert set(valid) == {(1, 1), (1, 2), (2, 1)}
    assert rejects == {(1, 3): "votes", (1, 4): "start", (1, 5): "end", (1, 6): "answered",
                       (1, 7): "article_id", (1, 8): "field_count", (2, 2): "unterminated_quote"}
    first = valid[(1, 1)]
    assert first.title == '제목 "하나"' and first.content == "본문\r\n둘째 줄"
    second = valid[(1, 2)]
    assert second.end is None and second.title == "" and second.content == ""
    moved = valid[(2, 1)]
    assert (moved.article_id, moved.votes, moved.answered, moved.title) == (1, 500, 1, "새 제목")
    assert moved.start == dt.date(2025, 1, 1)


def test_upsert_and_history(spark):
    posts = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), None, 0, 120, "교통", "옛 제목", "옛 본문"),
         (3, dt.date(2025, 1, 3), None, 0, 7, None, None, None)],
        "article_id long, start date, end date, answered int, votes long, category string, "
        "title string, content string")
    valid = CE.valid_records(CE.checked_records(CE.raw_records(exports(spark))))
    merged = {r.article_id: r for r in SN.upsert(posts, valid).collect()}
    assert merged[1].votes == 500 and merged[1].source == "export" and merged[1].title == "새 제목"
    assert merged[2].source == "export" and merged[3].source == "posts" and merged[3].exported_at is None
    # The same records again, in another order, give the same table.
    again = {r.article_id: r for r in SN.upsert(posts, valid.unionByName(valid).repartition(3)).collect()}
    assert again == merged
    hist = SN.version_history(posts, valid).orderBy("article_id", "version_no").collect()
    one = [(r.version_no, r.votes, r.answered, r.is_current) for r in hist if r.article_id == 1]
    assert one == [(1, 120, 0, False), (2, 150, 0, False), (3, 500, 1, True)]
    assert [r.valid_to for r in hist if r.article_id == 1][0] == dt.datetime(2025, 2, 1)


def test_batch_by_batch_merge_equals_upsert(spark):
    posts = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), None, 0, 120, "교통", "옛 제목", "옛 본문"),
         (3, dt.date(2025, 1, 3), None, 0, 7, None, None, None)],
        "article_id long, start date, end date, answered int, votes long, category string, "
        "title string, content string")
    valid = CE.valid_records(CE.checked_records(CE.raw_records(exports(spark)))).cache()
    want = sorted(map(tuple, SN.upsert(posts, valid).collect()))
    for order in ([1, 2], [2, 1]):
        current = SN.start_merged(posts)
        for export_id in order:
            current = SN.merge_batch(current, valid.filter(f"export_id = {export_id}")).cache()
        got = sorted(map(tuple, current.select(*SN.MERGED_COLUMNS).collect()))
        assert got == want
