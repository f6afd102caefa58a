from tillbook.llm import queries, webtext

LONG = "The town was built by the river and it has been there for a very long time."

#: Made-up pages, with the text that a reader would call the article.
PAGES = {
    "marked article": (
        f"<html><head><title>Site</title><style>p{{}}</style><script>var a='</p>';</script></head><body>"
        f"<nav><ul><li><a href=/>Home</a></ul></nav><div class='ad'>Buy. Now.</div><header>Site name</header>"
        f"<article><header><h1>Head &amp;  line</h1></header><p><b>{LONG}<br>Yes.</b><p>No.\n"
        f"<div class='share-box'>Tell friends</div><p>So.<section id=comments><p>{LONG}</section></article>"
        f"<form>Name <input></form><footer>&copy; us</footer>",
        f"Head & line\n{LONG} Yes.\nNo.\nSo."),
    "no article": (
        f"<body><div>Site</div><div><a href=a>One</a> <a href=b>two</a></div><h2>Heading</h2><div>{LONG}</div>"
        f"<div>Short.</div><div>{LONG}</div><div role=contentinfo>{LONG}</div></body>",
        f"Heading\n{LONG}\nShort.\n{LONG}"),
    "main beside an empty article": (
        f"<main><p>One</p><p>{LONG}</p><article></article></main><p>{LONG}", f"One\n{LONG}"),
    "unknown language": ("<article><p>" + "слово " * 30 + "</article>", ("слово " * 30).strip()),
    "links in an article": (
        f"<article><p>{LONG}</p><ul><li><a href=a>More news of the day</a></ul></article>", LONG),
    "cut off in a tag": (f"<article><p>{LONG}</p><p>Last<a hre", f"{LONG}\nLast"),
    "cut off in a reference": ("<article><h1>One &am</h1><p>Two &amp</article>", "One &am\nTwo &"),
    "plain text": (LONG, LONG),
    "no text": ("<div></div><!-- nothing -->", ""),
    "empty": ("", ""),
}


def test_pages():
    for name, (html, want) in PAGES.items():
        assert webtext.main_text(html) == want, name


def test_unclear_blocks_follow_the_nearest_decided_one():
    labels = [None, False, None, None, None, True, None]
    assert webtext.final_labels(labels, bounds=False) == [False, False, False, True, True, True, True]
    assert webtext.final_labels([None, None], bounds=True) == [True, True]
    assert webtext.final_labels([], bounds=True) == []


def test_broken_markup_takes_linear_time():
    # In quadratic time, any one of these would take minutes.
    for part in ("<div>", "<b>", "</div>", "<p><span>", "<", "&", "<!--", "<article class='x", "<a title=it's>",
                 "<title>", "<b x=\"><i y='>"):
        assert isinstance(webtext.main_text(part * 100_000), str)


def test_page_texts(spark, folder_of):
    big = 2**60 + 1
    rows = [(big + i, f"http://{i}", html, "x") for i, (html, _) in enumerate(PAGES.values())]
    rows += [(None, None, None, None), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = queries.page_texts(spark, folder_of(pages=pages))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    want = [(big + i, f"http://{i}", text, len(text)) for i, (_, text) in enumerate(PAGES.values())]
    want += [(None, None, "", 0), want[0]]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
