"""Raw files on disk: access logs and lead sheets read as text and parsed."""

from starmart.sources import leads, weblog


def test_access_log_files(spark, tmp_path):
    # Made-up access-log file with one good line, one anonymous line and one junk line.
    path = tmp_path / "web00-access-2024-03-03.log"
    path.write_text(
        '192.0.2.1 - - [03/Mar/2024:08:00:05 ] "GET / HTTP/1.1" 200 10 "-" "Mozilla/5.0 (iPad) Mobile"\n'
        '192.0.2.9 - ann [03/Mar/2024:09:00:00 +0100] "POST /cart HTTP/1.1" 302 - "-" "Windows NT"\n'
        'garbage\n')
    lines = weblog.read_access_log_files(spark, str(path))
    parsed = weblog.parse_access_log(lines)
    rows = {r.line: r for r in parsed.collect()}
    assert len(rows) == 3
    assert rows["garbage"].reason == "unparseable"
    good = [r for r in rows.values() if r.reason is None]
    assert {r.username for r in good} == {None, "ann"}
    assert {r.device_class for r in good} == {"Tablet", "Desktop"}


def test_lead_csv_files(spark, tmp_path):
    # Made-up lead sheet with a quoted comma and a malformed score.
    header = ",".join(leads.LEAD_HEADER)
    path = tmp_path / "leads_a.csv"
    path.write_text(header + "\n"
                    + 'u-1,Ann,Lee,a@x,0044 1,"Acme, Inc",Referral,Converted,12,2024-01-02\n'
                    + 'u-2,Bo,Ng,b@x,1,Zed,Website,New,high,2024-01-03\n')
    parsed = leads.parse_lead_lines(leads.read_lead_files(spark, str(path)))
    reasons = sorted((r.source_lead_id, r.reason) for r in parsed.collect())
    assert reasons == [("u-1", None), ("u-2", "engagement_score")]
    dim = leads.lead_dimension(parsed).collect()
    assert [(r.lead_id, r.company_name, r.phone_number) for r in dim] == [(1, "Acme, Inc", "0044 1")]
