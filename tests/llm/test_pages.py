"""Web archives and page text on small pages that the tests build."""

import hashlib

from wattgrid.llm import pagetext, warc


def test_archives_read_back(spark, tmp_path):
    big = "<p>é</p>" * 300
    rows = [(1, "http://a.example/1", big), (7, "http://b.example/", big), (3, None, big), (4, "http://a.example/x y", "small"),
            (5, "http://a.example/5", "small"), (6, "http://a.example/6", None), (-9, "http://a.example/9", "line\r\n\r\nWARC/1.1\r\n\r\n" * 90),
            (None, "http://a.example/n", big)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        revisit = html == big and i != 7
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert found[i].payload is None if revisit else bytes(found[i].payload) == raw
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_article_without_surroundings():
    page = """<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <header>top</header><nav><ul><li><a href="/">home</a></ul></nav><div class="ad">buy</div><div id="cookie-notice">ok</div>
      <article><h1>A &amp; B</h1><p>one<b>two</b>\n three<br>four<p title="a > b">five &lt;six&gt;<form>name<input></form>
      <div class="comments"><p>first!</p></div><!-- hidden <p>x --></article><aside>more</aside><footer>&copy; us</footer>"""
    assert pagetext.main_text(page) == "A & B onetwo three four five <six>"
    assert pagetext.main_text("plain &eacute; text") == "plain é text"
    assert pagetext.main_text("<p>cut off <b") == "cut off"
    assert pagetext.main_text("") == ""


def test_text_after_a_skipped_inline_element_stays():
    assert pagetext.text_blocks('<p>Text <span class="ad">x</span> more</p>') == [("/p", "Text more")]
    assert pagetext.main_text('<p>Text <span class="ad"><span>x</span> <b>y</span> more</p>') == "Text more"
    assert pagetext.main_text('<p>Text <a class="ad"><div>x</div></a> more</p> end') == "Text more end"
    assert pagetext.main_text('<body><a class="nav-link" href="/">Home</a><article><p>Story</p></article></body>') == "Story"


def test_wrappers_named_after_their_surroundings_stay():
    for tag in ('body class="has-sidebar"', 'body class="search"', 'article class="post comments-open"', 'main id="related"',
                'div id="content" class="no-ads"', 'div class="page with-sidebar"', 'div class="comments-open"'):
        assert pagetext.main_text(f"<{tag}><p>Story</p></{tag.split()[0]}>") == "Story", tag
    for names in ("ad", "post comments", "top-nav", "nav-link", "ad-slot-1", "cookie_notice", "sidebar-wrapper"):
        assert pagetext.main_text(f'<div class="{names}">x</div><p>Story</p>') == "Story", names


def test_branches_that_repeat_over_a_site_are_cut(spark):
    rows = [(k, f"https://site.example/{k}", f"<div class=x>Always the same</div><div class=y>Story number {k}</div>") for k in range(20)]
    rows += [(90, "https://other.example/", rows[0][2]), (91, None, None)]
    found = {r.page_id: r.text for r in pagetext.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k] == f"Story number {k}" for k in range(20))
    assert found[90] == "Always the same Story number 0" and found[91] == ""


def test_copies_of_a_page_do_not_cut_its_story(spark):
    def page(host, story):
        return f"<div class=x>Story {story}</div>" if host == "plain" else f"<article><h1>News</h1><p>Story {story}</p></article>"

    # the hosts differ in whether they mark the article; "few" has different pages with the same few stories
    rows = [(k, f"https://{host}.example/{k}", page(host, max(k % 100 - 15, 0))) for k, host in
            [*((k, "plain") for k in range(20)), *((k, "marked") for k in range(100, 120))]]
    rows += [(k, f"https://few.example/{k}", f"<p>Visit {k}</p>{page('few', k % 2)}") for k in range(200, 300)]
    found = {r.page_id: r.text for r in pagetext.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k] == f"Story {max(k - 15, 0)}" for k in range(20))
    assert all(found[k] == f"News Story {max(k - 115, 0)}" for k in range(100, 120))
    assert all(found[k] == f"News Story {k % 2}" for k in range(200, 300))
