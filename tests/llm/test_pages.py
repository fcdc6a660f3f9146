from botrecon.llm.pages import extract_pages, main_text

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie notice">We use cookies</div><article><header>By me</header><h1>A &amp; B</h1><p>First <b>bold
 text<br>goes on.<p>Second &eacute;.<script>var t="</p>";</script><aside>Buy</aside><div class="ad">Ad</div><ul><li>one<li>two</ul>
<section class=comments><p>nice!</section></article><form>Name</form><footer>&copy; me</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "A & B\nFirst bold text goes on.\nSecond é.\none\ntwo"


def test_unmarked_page_keeps_the_dense_region():
    story = "".join(f"<p>{'A long sentence about something. ' * 8}</p>" for _ in range(4))
    links = "".join(f"<a href=/{i}>item</a> <i>n</i> " for i in range(30))
    text = main_text(f"<body><div>{links}</div><div>{story}</div><div>{links}</div></body>")
    assert text.count("\n") == 3 and "item" not in text


def test_table_with_odd_rows(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (None, "u", "<p>plain", "x"), (4, "u", "<p>" + "w " * 200_000, "x"), (4, "u", "<nav>only</nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_pages(pages).collect()
    assert [(r.page_id, r.n_chars) for r in got] == [(1, 0), (2, 0), (None, 5), (4, 399_999), (4, 0)]
    assert extract_pages(pages.limit(0)).count() == 0


def test_names_that_contain_a_left_out_word():
    """Made-up pages whose articles have such names."""
    text = "A long paragraph of the article that has enough words to count as one, and then some more of them."
    body = f"<div class='page-header'><h1>The headline</h1></div><p>{text}</p><p>{text}</p>"
    whole = f"The headline\n{text}\n{text}"
    for start, end in [
        ("<article class='post tag-cookies'>", "</article>"),
        ("<article class='comments-open'>", "</article>"),
        ("<main id='related'>", "</main>"),
        ("<html class='cookies'><body><article>", "</article></body></html>"),
        ("<div id='content' class='has-sidebar'><article>", "</article></div>"),
    ]:
        assert main_text(f"{start}{body}<div class='wide ad'>{text}</div>{end}") == whole
    assert text in main_text(f"<div id='content' class='has-sidebar'><p>{text}</p></div>")


TEXT = "A long paragraph of the article that has enough words to count as one, and then some more of them."


def test_tags_of_a_menu_do_not_count_for_the_article():
    """Made-up page: a menu of 200 links before an article of one paragraph."""
    menu = "<nav>" + "<a href=/x>item</a>" * 200 + "</nav>"
    assert main_text(f"<body>{menu}<div><p>{TEXT}</p></div><div><p>{TEXT}</p></div></body>") == f"{TEXT}\n{TEXT}"


def test_table_cells_and_short_last_paragraphs_stay():
    """Made-up page without an article element."""
    table = "<table><tr><td>Berlin</td><td>3.6</td></tr></table>"
    html = f"<body><div id=page><p>{TEXT}</p><p>{TEXT}</p>{table}</div><div><p>The <i>end</i>.</p></div></body>"
    assert main_text(html) == f"{TEXT}\n{TEXT}\nBerlin\n3.6\nThe end."


def test_a_form_around_the_article_is_not_left_out():
    """Made-up page inside one form, with a small form of its own."""
    assert main_text(f"<body><form><article><h1>Title</h1><p>{TEXT}</p></article></form><form>Your name</form></body>") == f"Title\n{TEXT}"


def test_notices_and_comments_with_longer_names_go():
    """Made-up page."""
    notice = "<div class='cookie-notice'><p>We use cookies to improve this page.</p></div>"
    comments = "<ul class='comment-list'><li>Nice article, thank you!</li></ul>"
    assert main_text(f"<body>{notice}<article><h1>Title</h1><p>{TEXT}</p>{comments}</article></body>") == f"Title\n{TEXT}"
