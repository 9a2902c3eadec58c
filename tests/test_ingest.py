"""Text ingest: access logs, lead sheets and run logs."""

import datetime as dt

import pytest

from oracle import assert_same
from starmart.plans import ingest
from starmart.sources import leads, runlog, weblog

CASES = [
    ("weblog_file_ingest", ingest.run_weblog_file_ingest, weblog.WEBLOG_FILE_INGEST_SQL),
    ("lead_sheet_ingest", ingest.run_lead_sheet_ingest, leads.LEAD_SHEET_INGEST_SQL),
    ("lead_funnel_by_source", ingest.run_lead_funnel_by_source, leads.LEAD_FUNNEL_BY_SOURCE_SQL),
    ("run_audit", ingest.run_run_audit, runlog.RUN_AUDIT_SQL),
    ("run_status_by_month", ingest.run_run_status_by_month, runlog.RUN_STATUS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small, odd, name, job, sql):
    assert assert_same(job(spark, small), small, sql) > 0
    assert_same(job(spark, odd), odd, sql)


def test_access_log_edge_lines(spark):
    # Made-up log lines covering each accepted shape and each kind of reject.
    rows = [
        (1, "f", '192.0.2.1 - - [03/Mar/2024:08:00:05 ] "GET / HTTP/1.1" 200 10 "-" "Mozilla/5.0 (iPad) Mobile"'),
        (2, "f", '192.0.2.1 - bob [03/Mar/2024:08:00:05 +0530] "GET /a HTTP/1.1" 404 - "http://r" "X Android Y"'),
        (3, "f", '192.0.2.1 - bob [03/Mar/2024:08:00:05-0300] "GET /a HTTP/1.1" 200 5 "-" "Windows"'),
        (4, "f", '192.0.2.1 - bob [31/Feb/2024:08:00:05] "GET /a HTTP/1.1" 200 5 "-" "Windows"'),
        (5, "f", '192.0.2.1 - bob [03/Mar/2024:08:00:05] "GET /a HTTP/1.1" 200 5 "-" "Wind'),
        (6, "f", ""),
        (7, "f", '192.0.2.1 - bob [03/mar/2024:08:00:05] "GET /a HTTP/1.1" 200 5 "-" "Windows"'),
        (8, "f", '192.0.2.1 - - [03/Mar/2024:08:00:05 ] "GET / HTTP/1.1" 200 10 "-" "Mozilla/5.0 (iPad) Mobile"'),
    ]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line string")
    out = {r.line_id: r for r in weblog.parse_access_log(lines).collect()}
    assert out[1].reason is None and out[1].username is None and out[1].device_class == "Tablet"
    assert out[1].log_time == dt.datetime(2024, 3, 3, 8, 0, 5)
    assert out[2].log_time == dt.datetime(2024, 3, 3, 2, 30, 5) and out[2].bytes is None
    assert out[2].device_class == "Tablet" and out[2].referrer == "http://r"
    assert out[3].log_time == dt.datetime(2024, 3, 3, 11, 0, 5)
    assert out[4].reason == "invalid_time"
    assert out[5].reason == "unparseable" and out[6].reason == "unparseable"
    assert out[7].reason == "unparseable"
    assert out[8].reason is None


def test_lead_lines_quotes_and_rejects(spark):
    # Made-up lead sheet lines: a quoted comma, leading-zero phone, bad score, bad date.
    header = ",".join(leads.LEAD_HEADER)
    rows = [
        (1, "s", 1, header),
        (2, "s", 2, 'b-2,Ann,Lee,a@x,007 12,"Acme, Inc",Referral,Converted,12,2024-01-02'),
        (3, "s", 3, 'a-1,Bo,Ng,b@x,+1 (2),Zed,Website,New,,2024-02-29'),
        (4, "s", 4, 'c-3,Cy,Oz,c@x,1,Zed,Website,New,high,2024-02-01'),
        (5, "s", 5, 'd-4,Di,Po,d@x,1,Zed,Website,New,5,2024-02-30'),
        (6, "s", 6, ''),
        (7, "s", 7, 'b-2,Ann,Lee,a@x,007 12,"Acme, Inc",Referral,Converted,99,2024-01-02'),
        (8, "s", 8, 'e-5,Too,Few,fields'),
    ]
    lines = spark.createDataFrame(rows, "line_id long, sheet_name string, line_no int, line string")
    parsed = leads.parse_lead_lines(lines)
    reasons = {r.line_id: r.reason for r in parsed.collect()}
    assert reasons == {2: None, 3: None, 4: "engagement_score", 5: "contact_date", 7: None, 8: "field_count"}
    dim = {r.source_lead_id: r for r in leads.lead_dimension(parsed).collect()}
    assert [dim["a-1"].lead_id, dim["b-2"].lead_id] == [1, 2]
    assert dim["b-2"].company_name == "Acme, Inc" and dim["b-2"].phone_number == "007 12"
    assert dim["b-2"].engagement_score == 12 and dim["a-1"].engagement_score is None


def test_run_log_status(spark):
    # Made-up run log lines for an ok run, a failed run with a traceback and an aborted run.
    rows = [
        (1, "r1", "2024-01-01 00:00:00,000 - INFO - run started"),
        (2, "r1", "2024-01-01 00:00:01,500 - INFO - extract done, 5 order rows"),
        (3, "r1", "2024-01-01 00:00:02,000 - INFO - run finished"),
        (4, "r2", "2024-01-02 00:00:00,000 - INFO - run started"),
        (5, "r2", "2024-01-02 00:00:00,250 - ERROR - load failed: boom"),
        (6, "r2", "Traceback (most recent call last):"),
        (7, "r2", "2024-01-02 00:00:00,300 - INFO - run finished"),
        (8, "r3", "2024-01-03 00:00:00,000 - INFO - run started"),
        (9, "r3", "2024-01-03 00:00:00,000 - INFO - run started"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, run_folder string, line string")
    audit = {r.run_id: r for r in runlog.run_audit(runlog.parse_run_log(lines)).collect()}
    assert audit["r1"].status == "ok" and audit["r1"].duration_ms == 2000
    assert audit["r2"].status == "failed" and audit["r2"].failed_stage == "load"
    assert audit["r3"].status == "aborted" and audit["r3"].duration_ms == 0
