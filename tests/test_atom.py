"""Tests comparing JVM Atom feed parsing with Python's XML parser, using synthetic valid and malformed feeds."""

from xml.etree import ElementTree

import pandas as pd

from tallyforge.sources.atom import NAMESPACE, read_feeds
from tests.support import get_data_dir

ENTRIES = (
    '<entry>\n <title type="text">A &amp; B&#233;</title><summary> s\n<![CDATA[<i>raw</i>]]></summary>\n'
    ' <link rel="first" href="one?a=1&amp;b=2"/><link href="two"/>'
    "<author> <name> Ann</name><uri>u</uri> </author><author/><author><name>Bo</name></author></entry>\n"
    "<group><entry><title>nested</title></entry></group><entry/><entry> </entry>"
    "<entry><title/><summary> </summary><link/><source><title>elsewhere</title></source></entry>"
    '<entry xmlns:m="urn:media"><m:title>caption</m:title><title>007</title><title>second</title></entry>'
    '<entry xmlns="urn:other"><title>foreign</title></entry>'
)
FEED = f'<feed xmlns="{NAMESPACE}"><title>All</title>{ENTRIES}</feed>'


def plain_entries(body):
    try:
        entries = ElementTree.fromstring(body).iterfind("entry", {"": NAMESPACE})
        namespaces = {"": NAMESPACE}
    except ElementTree.ParseError:
        return None
    return [
        (
            entry.findtext("title", "", namespaces) or None,
            entry.findtext("summary", "", namespaces) or None,
            next(
                (link.get("href", "") for link in entry.iterfind("link", namespaces)),
                "",
            ),
            [
                author.findtext("name", "", namespaces)
                for author in entry.iterfind("author", namespaces)
            ],
        )
        for entry in entries
    ]


def test_valid_truncated_and_malformed_feeds_match_elementtree(table):
    source_files = pd.read_parquet(f"{get_data_dir('sf0.1')}/source_files.parquet")
    bodies = [
        *source_files.body[source_files.file_path.str.startswith("feeds/")],
        *(FEED[:length] for length in range(len(FEED) + 1)),
        f'﻿<?xml version="1.0"?>\n<!-- before --><!DOCTYPE feed>\n{FEED}\n<!-- after --><?done?>\n',
        *(
            FEED + suffix
            for suffix in ("junk", "<more/>", FEED, "</feed>", "<!-- open")
        ),
        *(
            FEED.replace(*edit)
            for edit in [
                ("&amp;", "&"),
                ("&amp;", "&nbsp;"),
                ("</uri>", ""),
                ('"two"', "two"),
            ]
        ),
        f"junk{FEED}",
        f' <?xml version="1.0"?>{FEED}',
        f'<feed xmlns="{NAMESPACE}"/>',
        f"<feed>{ENTRIES}</feed>",
        f'<a:feed xmlns:a="{NAMESPACE}"><a:entry><a:title>prefixed</a:title><a:link href="x"/></a:entry></a:feed>',
    ]
    feeds = read_feeds(table("file_path int, body string", enumerate(bodies))).collect()
    actual = {
        feed.file_path: None if feed.reason else feed.entries or [] for feed in feeds
    }
    expected = dict(enumerate(map(plain_entries, bodies)))
    assert [
        (bodies[index][-60:], actual[index])
        for index in expected
        if actual[index] != expected[index]
    ] == []


def test_external_entities_are_not_resolved(table, tmp_path):
    (tmp_path / "private.txt").write_text("private")
    declaration = (
        f'<!DOCTYPE feed [<!ENTITY leak SYSTEM "file://{tmp_path}/private.txt">]>'
    )
    body = declaration + FEED.replace("007", "&leak;")
    assert read_feeds(table("file_path int, body string", [(1, body)])).collect() == [
        (1, None, "not well-formed XML")
    ]
