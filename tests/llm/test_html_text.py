"""Main text of pages made up for the test."""

from auditlens.llm.html_text import extract_main_text, main_text

PROSE = "This is the text of the article, and it is long enough to be seen as prose by the rules of the first pass."


def test_an_article_element_keeps_all_its_blocks():
    page = f"""<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home of the site</a></nav>
    <div class="ad">{PROSE}</div><article><h1>Title &amp; more</h1><p><b>Short<br>line<p>{PROSE}</p><p>| a | b | c | {'x ' * 60}</p>
    <section id="comments"><p>{PROSE}</p></section><form>{PROSE}</form></article><footer>&copy; {PROSE}</footer>"""
    assert main_text(page).split("\n\n") == ["Title & more", "Short line", PROSE, "| a | b | c | " + "x " * 59 + "x"]


def test_without_an_article_element_blocks_are_judged():
    page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">{PROSE}</div><ul><li><a href=x>{PROSE}</a></ul>
    <div><h2>Heading</h2><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p></div><aside>{PROSE}</aside><div class="reader comments">{PROSE}</div>"""
    assert main_text(page).split("\n\n") == ["Heading", PROSE, "Yes.", PROSE]


def test_names_and_forms_around_the_article_do_not_drop_it():
    inner = f'<h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p><div class="share">Share this</div><div class="sidebar"><p>{PROSE}</p></div>'
    kept = ["Title", PROSE, PROSE]
    for start, end in (('<div class="content has-sidebar">', "</div>"), ('<form id="aspnetForm">', "</form>"), ('<div class="post comments-open">', "</div>")):
        assert main_text(f"<body>{start}{inner}{end}</body>").split("\n\n") == kept
        assert main_text(f"<body>{start}<article>{inner}</article>{end}<div class=ad>{PROSE * 9}</div></body>").split("\n\n") == kept
    widgets = "".join(f'<div class="elementor-widget-container"><p>{PROSE}</p></div>' for _ in range(4))
    comments = f'<div id="comments">{f"<p>{PROSE}</p>" * 9}</div>'
    assert main_text(f"<body><div>{widgets}</div>{comments}</body>").split("\n\n") == [PROSE] * 4


def test_pages_in_languages_without_stop_words_keep_their_text():
    polish = "Wczoraj wieczorem mieszkańcy miasta spotkali się przy rynku, aby wspólnie obejrzeć pokaz świateł nad rzeką."
    russian = "Вчера вечером жители города собрались на площади, чтобы вместе посмотреть представление над рекой."
    chinese = "昨天晚上，城里的居民聚集在广场上，一起观看河上的灯光表演。" * 4
    for text in (polish, russian, chinese):
        page = f"<body><ul><li><a href=x>{text}</a></ul><div><h1>Tytuł</h1><p>{text}</p><p>{text}</p></div><div class=cookie>{PROSE}</div></body>"
        assert main_text(page).split("\n\n") == ["Tytuł", text, text]


def test_odd_pages(spark):
    pages = ["", None, "<", "plain", "<article>", f"<article><p>cut {PROSE}", "<article>&#233;&nbsp;&lt;b&gt;</article>"]
    frame = spark.createDataFrame([(k, p) for k, p in enumerate(pages)], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in frame.select("page_id", extract_main_text(frame["html"]).alias("text")).collect()}
    assert got == {0: "", 1: "", 2: "<", 3: "plain", 4: "", 5: f"cut {PROSE}", 6: "é <b>"}


def test_linked_titles_linked_paragraphs_and_code_stay():
    code = "for (k = 0; k != n; ++k) { sum += a[k] * b[k]; ptr = &table[k]; flush(ptr, sizeof(*ptr)); } // 0x7f 0x80 0xff"
    inner = f'<h1><a href="/x">A linked title</a></h1><p>{PROSE}</p><pre>{code}</pre><p>{PROSE}</p>'
    menu = "<ul>" + "".join(f"<li><a href=/{k}>Part {k}</a></li>" for k in range(5)) + "</ul>"
    assert main_text(f"<body>{menu}<div>{inner}</div>{menu}</body>").split("\n\n") == ["A linked title", PROSE, code, PROSE]
    linked = f'<p><a href="/y">{PROSE}</a></p>'
    kept = main_text(f"<body>{menu}<article>{inner}{linked}{menu}</article></body>").split("\n\n")
    assert kept == ["A linked title", PROSE, code, PROSE, PROSE]


def test_short_articles_stay():
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        page = f"<body><nav><a href=/>Home</a></nav><ul><li><a href=/a>News</a></ul>{start}<h1>Closed</h1><p>Back on Monday.</p>{end}<footer>(c)</footer></body>"
        assert main_text(page) == "Closed\n\nBack on Monday."


def test_very_many_short_blocks_take_linear_time():
    import time

    began = time.monotonic()
    text = main_text(f"<body><p>{PROSE}</p>" + "<p>Yes.</p>" * 100_000 + "</body>")
    assert text.count("Yes.") == 100_000 and time.monotonic() - began < 30
