"""Operators on web pages. All pages and addresses are made up for the tests."""

import gzip
import hashlib
import re

from pyspark.sql import functions as F

from payback.llm import main_text, tables, url_filter, warc
from payback.llm.labelled_pages import labelled_pages


def test_archives_give_back_every_capture(spark, tmp_path):
    long, tricky = "<p>é</p>" * 50, "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9
    rows = [(3, "http://a/x y", long), (1, "http://a/1", long), (2, None, long), (4, "http://b", "short"), (5, "http://b", "short")]
    rows += [(6, "http://c", None), (7, "http://d", tricky)]
    captures = [(*r, "GET / HTTP/1.1" if r[0] != 4 else None, f"number: {r[0]}") for r in rows]
    df = spark.createDataFrame(captures, "capture_id bigint, url string, payload string, request string, metadata string")
    warc.write_archives(df, str(tmp_path / "archives"))
    found = {int(r.metadata.split()[1]): r for r in warc.assemble_captures(warc.read_records(spark, str(tmp_path / "archives"))).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6, 7]
    for i, _, payload in rows:
        data, response = (payload or "").encode(), found[i].response
        assert (response.payload_bytes, response.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert response.type == ("revisit" if i in (2, 3) else "response")
        assert response.payload == ("" if i in (2, 3) else payload or "")
    assert found[3].response.refers_to == found[1].record_id
    assert found[4].request is None and found[5].request.startswith("GET /")
    records = [r for f in (tmp_path / "archives").glob("*.gz") for r in warc._records(gzip.decompress(f.read_bytes()))]
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r["warc-date"]) for r in records)
    assert {r["warc-type"] for r in records if "warc-profile" in r} == {"revisit"}


def test_archives_are_bounded_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 200_000)
    made = F.concat(F.repeat(F.lit("long page "), 2000), F.col("id").cast("string"))
    pages = spark.range(-30, 70).select(F.col("id").alias("capture_id"), F.lit("http://a/").alias("url"), made.alias("payload"))
    pages = pages.unionByName(pages.where("capture_id < -20")).withColumns({"request": F.lit("GET / HTTP/1.1"), "metadata": F.lit("a: b")})
    warc.write_archives(pages, str(tmp_path / "archives"))
    sizes = [len(gzip.decompress(f.read_bytes())) for f in (tmp_path / "archives").glob("*.gz")]
    assert max(sizes) < 400_000
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "archives"))).count() == 100


def test_no_captures_give_no_records(spark, tmp_path):
    none = spark.createDataFrame([], "capture_id bigint, url string, payload string, request string, metadata string, digest string, first int")
    warc.write_archives(none, str(tmp_path / "archives"))
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "archives"))).count() == 0


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://WWW.Example.NET/en/a?x", None),
        (2, "http://shop.net/a", None),
        (3, "http://shop.net", ""),
        (4, "https://mirror.example/b", link.format("http://shop.net/a")),
        (5, "https://other.example/b", link.format("http://shop.net/c") + "<META http-equiv=refresh content='0; URL=http://x.example.net/en/'>"),
        (6, None, None),
        (7, "no address", None),
        (8, "http://a.example.com/de/#t", None),
        (9, "http://plain.example/", None),
        (2, "http://shop.net/a", None),
    ]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(found) == len(rows)
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert verdicts == {
        1: ("www.example.net", "/en/a", "example.net/en/", "allow"),
        2: ("shop.net", "/a", "net/", "block"),
        3: ("shop.net", "", None, "allow"),
        4: ("mirror.example", "/b", None, "block"),
        5: ("other.example", "/b", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("a.example.com", "/de/", "example.com/de/", "block"),
        9: ("plain.example", "/", None, "allow"),
    }


def test_relative_links_stay_on_their_host(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://shop.net/x/a", link.format("/index.html")),
        (2, "http://plain.example/b", link.format("/index.html")),
        (3, "http://other.example/b", link.format("//www.shop.net/x/a/")),
        (4, "http://far.example/b", '<base href="http://shop.net/x/y/">' + link.format("../a?ref=1")),
        (5, "http://mail.example/b", link.format("mailto:a")),
        (6, "http://shop.net/c", link.format("mailto:a")),
    ]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 3, 4, 6}


def test_links_resolve_against_the_page(spark):
    expected = {
        "http://x.example/": "http://x.example/",
        "//y.example/p": "https://y.example/p",
        "/p?q": "https://a.example/p?q",
        "p": "https://a.example/b/p",
        "./p/.": "https://a.example/b/p/",
        "../../../p#t": "https://a.example/p#t",
        "..": "https://a.example/",
        "?r=../s": "https://a.example/b/c?r=../s",
        "#t": "https://a.example/b/c?q=/d",
        "javascript:x": None,
    }
    links = spark.createDataFrame([(k, "https://a.example/b/c?q=/d#e") for k in expected], "link string, base string")
    found = links.select("link", url_filter.resolve_link(links["link"], links["base"])).collect()
    assert dict(map(tuple, found)) == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, k) for k in range(6, 40)] + [(50, 50), (39, 3)]
    found = tables.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    expected = {i: 100 for i in range(100, 141)} | {k: 3 for k in [3, 5, *range(6, 40)]}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_main_text_of_unseen_labelled_pages():
    weights, bonds = main_text.fit(labelled_pages())
    right = total = 0
    for page in labelled_pages(100, seed=5):
        nodes, runs = main_text.parse_page(page)
        main_text._traits(nodes)
        p, _ = main_text.marginals(nodes, weights, bonds)
        right += sum((p[i] >= 0.5) == nodes[i].label for i, _ in runs)
        total += len(runs)
    assert right / total > 0.98


def test_main_text_of_odd_pages(spark):
    body = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three.<p>Four <b>five.</article><footer>&copy; x</footer>"
    rows = [(1, "u", body), (2, None, None), (3, "u", ""), (4, "u", "<p>" * 3000 + "deep text, all alone here."), (5, "u", "<!-- open <script>x")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts == {1: "A & B\n\nOne two three.\n\nFour five.", 2: "", 3: "", 4: "deep text, all alone here.", 5: ""}


def test_only_hidden_elements_lose_their_text():
    weights, bonds = main_text.fit(labelled_pages())
    page = "<article><p>The first part of the story is here.{}</p><p>The second part of the story is here.</p><svg><text>x</text></svg></article>"
    first, second = "The first part of the story is here.", "The second part of the story is here."
    for inside, text in {
        "<svg/>": "",
        "<svg class='a>b' href=c/d />": "",
        "<svg width=5/>drawn</svg>": "",
        "<math/>": "",
        "<title-bar>": "",
        "<title>hidden</title>": "",
        "<math><mi>x</mi><mo>=</mo><mn>2</mn></math>": "x=2",
        "<math><mi>x</mi><annotation>\\x</annotation></math>": "x \\x",
    }.items():
        assert main_text.main_text(page.format(inside), weights, bonds) == f"{first}{text}\n\n{second}", inside


def test_articles_in_layouts_that_training_never_saw():
    """Names that only contain a word for furniture, link lists, notes and headlines belong to the article."""
    weights, bonds = main_text.fit(labelled_pages())
    story = ["The home side scored twice before the break.", "After it the guests came back, but it was too late."]
    told = "".join(f"<p>{s}</p>" for s in story)
    around = "<div class='topnavbar'><a href=/>Home</a> <a href=/n>News</a></div>{}<div class='pagefooter'>&copy; The paper. All rights reserved.</div>"
    links = "<ul><li><a href=/1>League table of the season</a></li><li><a href=/2>Interview</a></li></ul>"
    notes = "<p><a href=/g>See guide.</a></p><ol class='footnotes'><li>By our own count.</li><li>Since 1990.</li></ol>"
    for page, expected in {
        f"<div class='football-report'><h1>Late goals</h1>{told}</div>": ["Late goals", *story],
        f"<div class='inside'>{told}</div>": story,
        f"<section id='president'><h1>Late goals</h1>{told}</section>": ["Late goals", *story],
        f"<article>{told}<h2>Sources</h2>{links}</article>": [*story, "Sources", "League table of the season", "Interview"],
        f"<article>{told}{notes}</article>": [*story, "See guide.", "By our own count.", "Since 1990."],
        f"<main><div class='headline'>Late goals</div>{told}</main>": ["Late goals", *story],
        f"<div class='content'>{told}<div class='user-comments'><p>Great game, was there myself.</p></div></div>": story,
    }.items():
        assert main_text.main_text(around.format(page), weights, bonds) == "\n\n".join(expected), page


def test_deep_pages_take_linear_time():
    import time

    weights, bonds = main_text.fit(labelled_pages(40), rounds=5)
    start = time.process_time()
    main_text.main_text("<div>" * 100_000 + "</i>" * 100_000 + "text", weights, bonds)
    assert time.process_time() - start < 60


def test_messages_give_the_probabilities_of_all_labellings():
    """Marginals equal those from adding up every way to label a small tree."""
    import itertools
    import math

    nodes = [main_text.Node("div", parent, traits=[f"t{i}"]) for i, parent in enumerate([-1, 0, 0, 1, 1, 2])]
    weights, bonds = {f"t{i}": w for i, w in enumerate([0.3, -1.2, 0.7, 2.0, -0.4, 0.1])}, [0.6, -0.7, -0.2, 0.9]
    mass = [[0.0, 0.0] for _ in nodes]
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        value = sum(weights[f"t{i}"] for i, label in enumerate(labels) if label)
        value += sum(bonds[2 * labels[n.parent] + labels[i]] for i, n in enumerate(nodes) if i)
        for i, label in enumerate(labels):
            mass[i][label] += math.exp(value)
    p, _ = main_text.marginals(nodes, weights, bonds)
    assert all(abs(found - b / (a + b)) < 1e-9 for found, (a, b) in zip(p, mass, strict=True))
