"""The pages here are made up for the tests."""

from sheltercast.llm.extraction import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>Not here</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>The site of the week</h2></header><nav><ul><li><a href="/a">The menu of the day</a></li></ul></nav>
<div class="ad">Buy one of the best and most wonderful things in the world today</div>
<article><h1>A   short &amp; plain title</h1><p><b>It was the first day of the year, and nobody was in the street.<br><p>So.
<p>Later in the day they came out of the houses <a href="/x">and</a> it was loud.</p>
<div id="comments"><p>I think that this is the best of all the texts that are on the net.</p></div><p>End.</p></article>
<form><p>Please give us the name of the street that you live in</p></form><footer>&copy; The owner of the site"""


def test_main_text():
    assert main_text(PAGE).split("\n") == [
        "A short & plain title",
        "It was the first day of the year, and nobody was in the street.",
        "So.",
        "Later in the day they came out of the houses and it was loud.",
        "End.",
    ]


def test_class_names_do_not_drop_an_article():
    line = "It was the first day of the year, and nobody was in the street when they came out of the houses."
    text = f"<h1>A short title</h1><p>{line}</p><p>{line}</p><p>So.</p><p>{line}</p>"
    want = ["A short title", line, line, "So.", line]
    menu = '<div class="sidebar"><p>The best of the week is on the next page</p></div>'
    assert main_text(f'<div class="content has-sidebar">{text}{menu}</div>').split("\n") == want
    assert main_text(f'<article><div class="elementor-widget-container">{text}</div></article>').split("\n") == want
    assert main_text(f'<div class="widget"><p>{line} {line}</p><a href="/">More</a></div>') == f"{line} {line}"


def test_articles_in_other_scripts():
    chinese = "昨天下午，城里的人们走到河边，看见水已经涨得很高。他们决定把船拉到岸上，然后一起回家。"
    russian = "Вчера вечером жители города вышли к реке и увидели, что вода поднялась очень высоко."
    for line in (chinese, russian):
        page = f'<nav><a href="/">A</a></nav><div><h1>{line[:9]}</h1><p>{line}</p><p>{line[:5]}</p></div><footer>{line}</footer>'
        assert main_text(page).split("\n") == [line[:9], line, line[:5]]
    # no block here is long enough to decide
    assert main_text("<nav>Start</nav><div><p>Вода поднялась.</p></div><footer>Конец</footer>") == "Вода поднялась."


def test_comments_go_and_copyright_law_stays():
    line = "It was the first day of the year, and nobody was in the street when they came out of the houses."
    law = "Copyright law in the country was changed in the first year of the century, and it has not been the same since."
    comments = f'<div class="comments-list"><article class="comment"><p>{line} {line} {line}</p></article></div>'
    page = f'<div class="has-comments"><p>{line}</p><p>{law}</p>{comments}</div><p>Copyright 2020 The owner of the site</p>'
    assert main_text(page).split("\n") == [line, law]


def test_a_column_of_the_same_name_is_replaced(spark):
    df = spark.createDataFrame([("<p>One.", "old", 1)], "html string, text string, id int")
    assert [tuple(r) for r in extract_text(df).collect()] == [("<p>One.", 1, "One.")]
    assert [tuple(r) for r in extract_text(df, "html", "html").collect()] == [("old", 1, "One.")]


def test_odd_pages(spark):
    rows = [None, "", "<p", "a < b", "<a '" * 2000, "<article><p>Os los.</article>", "&#x41;&nbsp;b"]
    df = spark.createDataFrame([(i, h, "x") for i, h in enumerate(rows)], "page_id long, html string, n_chars string")
    got = [r.text for r in extract_text(df).orderBy("page_id").collect()]
    assert got[:4] == ["", "", "", "a < b"] and got[5:] == ["Os los.", "A b"]
    assert extract_text(df.where("page_id < 0")).collect() == []
