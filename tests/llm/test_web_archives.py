"""Records derived from made-up web pages: broken markup, and archive files read back record by record."""

from __future__ import annotations

import glob
import os
import time

import pytest

from kirana.llm import warc

RESPONSES = "record_id string, target_uri string, date string, headers map<string,string>, payload string"


@pytest.mark.parametrize("page, parts", [
    ("", ("", [], "")),
    ("a < b <c", ("", [], "a < b")),
    ("<title>one<title>two", ("", [], "one\ntwo")),
    ("<TITLE>a <b>b</b></TITLE><title>c</title>d", ("a b", [], "d")),
    ("<a class=x href=/p?a=1>x</a><a data-href='/no'>y</a><A HREF = ' /q ' href='/r'>z</a><a href>w</a>", ("", ["/p?a=1", "/q"], "xyzw")),
    ("<p title='a>b'>one</p><!-- <p>no --><script>if (a<b) '</p>'</script>two<style>never closed", ("", [], "one\ntwo")),
])
def test_parts_of_odd_pages(page, parts):
    assert warc.page_parts(page) == parts


@pytest.mark.parametrize("piece", ["<a ", "<title>", '<a href="', "<script>", "<!--", "<a x='\" ", "</title", "<a ="])
def test_broken_pages_take_time_in_proportion_to_their_length(piece):
    begin = time.process_time()
    warc.page_parts(piece * (1_000_000 // len(piece)))
    assert time.process_time() - begin < 5  # a second try at every tag would take hours


def test_written_archives_hold_every_record(spark, out_dir):
    rows = [(f"<urn:uuid:{i}>", f"http://a/{i}", "2025-01-01T00:00:00Z", {"Server": "s"}, f"<p>{i} é\r\n\r\n</p>WARC/1.0") for i in range(20)]
    records = warc.derived_records(spark.createDataFrame([*rows, rows[0], (None,) * 5], RESPONSES))
    folder = os.path.join(out_dir, "archive")
    warc.write_records(records, folder)
    found = []
    for name in glob.glob(f"{folder}/part-*"):
        with open(name, "rb") as archive:
            data = archive.read()
        while data:
            head, rest = data.split(b"\r\n\r\n", 1)
            size = int(head.rsplit(b"Content-Length: ", 1)[1])
            assert head.startswith(b"WARC/1.0\r\n") and rest[size:size + 4] == b"\r\n\r\n"
            found.append(head + b"\r\n\r\n" + rest[:size])
            data = rest[size + 4:]
    assert len(found) == 44 and sorted(found) == sorted(bytes(r.record) for r in records.collect())
