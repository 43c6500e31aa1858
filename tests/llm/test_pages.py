"""Page operators: exact archive round trips, URL rules and models. All pages are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest

from tripmart.llm.url_filter import Rule, filter_urls
from tripmart.llm.warc import archive_pages, read_index, read_records, write_archive

RULES = (Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/"), Rule("block", "com", "/ads"))


def test_archive_gives_back_every_page(spark, tmp_path):
    pages = [(5, "http://a/", "<p>é\r\n\r\n</p>"), (2, None, "<p>é\r\n\r\n</p>"), (3, "http://b/", None), (4, "u\r\nv", ""), (9, "http://c/", "x" * 100_000), (9, "http://c/", "x" * 100_000), (None, "http://d/", "<p>é\r\n\r\n</p>")]
    archive = str(tmp_path / "archive")
    archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), archive)
    first = {"<p>é\r\n\r\n</p>": 2, "": 3, "x" * 100_000: 9}
    expected = []
    for page_id, _, html in pages:
        body, holder = (html or "").encode(), first[html or ""]
        kind = ("response", None) if holder == page_id else ("revisit", holder)
        expected.append((page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), *kind))
    got = read_index(spark, archive).collect()
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, expected))
    assert spark.read.parquet(f"{archive}/payloads").count() == 3
    for row in read_records(spark, archive).collect():
        header, _, rest = bytes(row["record"]).partition(b"\r\n\r\n")
        assert header == row["header"] and rest == bytes(row["payload"]) + b"\r\n\r\n"
        assert f"Content-Length: {len(row['payload'])}".encode() in header
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert fields.keys() >= {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields) == (fields["WARC-Type"] == "revisit")


def test_damaged_payload_is_reported(spark, tmp_path):
    archive = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([(b"h", "0" * 64)], "header binary, payload_sha256 string"), spark.createDataFrame([(b"p",)], "payload binary"), archive)
    spark.createDataFrame([("0" * 64, b"other")], "payload_sha256 string, payload binary").write.mode("append").parquet(f"{archive}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_records(spark, archive).collect()


def test_small_payloads_and_empty_tables(spark, tmp_path):
    schema = "page_id long, url string, html string"
    archive_pages(spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], schema), str(tmp_path / "small"), min_payload=2)
    assert {r["record_type"] for r in read_index(spark, str(tmp_path / "small")).collect()} == {"response"}
    archive_pages(spark.createDataFrame([], schema), str(tmp_path / "none"))
    assert read_index(spark, str(tmp_path / "none")).count() == 0


def test_longest_rule_decides(spark):
    urls = {
        "http://Sub.BAD.org/x/1?q": ("sub.bad.org", "/x/1", "bad.org/x/", "block"),
        "http://bad.org/y#x": ("bad.org", "/y", "org/", "allow"),
        "http://notbad.org/x/": ("notbad.org", "/x/", "org/", "allow"),
        "https://a.com/ads": ("a.com", "/ads", "com/ads", "block"),
        "http://org": ("org", "", None, None),
        "no url": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in filter_urls(pages, RULES).collect()}
    for k, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[k]["host"], got[k]["path"], got[k]["rule"]) == (host, path, rule)
        assert got[k]["verdict"] == verdict if verdict else got[k]["verdict"] in ("allow", "block")
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_models_tell_urls_without_a_rule_apart(spark):
    rows = [(k, f"http://site{k}.org/news/article-{k}.html") for k in range(200)] + [(200 + k, f"http://win{k}.com/ads/casino?bonus={k}") for k in range(200)]
    rows += [(900, "http://other.net/news/article-7.html"), (901, "http://win.net/casino?bonus=9")]
    got = {r["page_id"]: r["verdict"] for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert (got[900], got[901]) == ("allow", "block")


def test_models_judge_the_urls_of_a_rule_they_never_saw(spark):
    """Made-up pages: each rule in turn is taken away, and its URLs are judged by what the other rules teach."""
    rng = random.Random(4)
    kinds = {"allow": ("news", "docs", "library", "museum"), "block": ("casino", "bonus", "poker", "jackpot")}
    rules = [Rule(verdict, f"{verdict[0]}{k}.com", "/x/") for verdict in kinds for k in range(4)]

    def url(verdict: str, host: str) -> str:
        words = [rng.choice(kinds[verdict]) for _ in range(3)]
        return f"https://{words[0]}.{host}/x/{words[1]}-{words[2]}/{rng.randrange(1000)}"

    urls = [(rule, url(rule.verdict, rule.host)) for rule in rules for _ in range(60)]
    pages = spark.createDataFrame([(k, address) for k, (_, address) in enumerate(urls)], "page_id long, url string")
    right = 0
    for held_out in (rules[0], rules[5]):
        got = filter_urls(pages, [rule for rule in rules if rule is not held_out]).where("rule is null").collect()
        assert len(got) == 60
        right += sum(row["verdict"] == held_out.verdict for row in got)
    assert right >= 114


def test_ordinary_pages_on_unseen_hosts_are_allowed(spark):
    """Made-up pages that differ only in the host and folder that the rules name."""
    rows = [(k, f"http://site{k}.{start}/{k}") for k, start in enumerate(["org", "com/ads", "bad.org/x", "net", "net/ads"] * 100)]
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).where("rule is null").collect()
    assert len(got) == 200 and sum(row["verdict"] == "allow" for row in got) >= 190
