from quarry.operators.web import page_link_list, page_text_of


def test_links_rules():
    # made-up page for the test
    html = """<html><head><script>var s = '<a href="/in-script">x</a>';</script>
    <style>a[href="/in-style"]{}</style></head><body>
    <!-- <a href="/in-comment">c</a> -->
    <A HREF="/one">1</A> <a href='two?x=1&amp;y=2'>2</a> <a href=three>3</a>
    <a href="  /one ">again</a> <a href="#top">t</a> <a href="JavaScript:void(0)">j</a>
    <a href="mailto:x@example.com">m</a> <a href="">e</a> <a name="n">no href</a>
    <a href="//other.example.org/p">proto</a> <a href="../up">up</a></body></html>"""
    got = page_link_list("https://site.example/dir/page.html#frag", html)
    assert got == [("https://site.example/one", 0),
                   ("https://site.example/dir/two?x=1&y=2", 1),
                   ("https://site.example/dir/three", 2),
                   ("https://other.example.org/p", 4),
                   ("https://site.example/up", 5)]


def test_links_on_broken_html():
    # an unclosed element and a tag cut off at the end of the text
    assert page_link_list("http://a.example/", "<a href='/x'>unclosed <div><a href=/y") == \
        [("http://a.example/x", 0)]


def test_text_headings_and_items():
    text = page_text_of("<h1>T&amp;T</h1><ul><li>a</li><li>b</li></ul><script>x()</script><p>p  q</p>")
    assert text == "# T&T\n- a\n- b\np q"
