"""Records of portal pages, on pages that are made up here with typical faults."""

import datetime as dt
from decimal import Decimal

from quarry.operators import portal
from quarry.operators.page_tree import page_tree


def rows(spark, kind, html, url="https://x.example/a/?pag=2"):
    pages = spark.createDataFrame([(1, kind, url, html), (2, kind, url, None), (3, "other", url, html), (4, kind, None, "")],
                                  "page_id long, kind string, url string, html string")
    return [r.asDict() for r in portal.records(pages, kind).collect()]


def test_tree_of_a_careless_page():
    page = page_tree("<ul><li class='a b'>one<li>two<ul><li>in</ul>more</ul><!-- <li>no</li> --></p>"
                     "<table><tr><td>1<td>2<tr><td>3</table><br>&eacute; ")
    assert [e.text() for e in page.all("li")] == ["one", "twoinmore", "in"]
    assert [[c.text() for c in r.all("td")] for r in page.all("tr")] == [["1", "2"], ["3"]]
    assert page.text("li.b") == "one" and page.text("li.c") is None and page.text("li.c", "td") == "1"


def test_auction_events(spark):
    found = rows(spark, "auction", """<ul><!-- <li class="event">old</li> -->
      <li class="event new"><span class="name">\n\tLeil&atilde;o A&nbsp;</span><a class="more" href="/leilao/12/lote/3">x</a>
        <p class="segment">IMÓVEIS (4)</p><p class="category">Online</p><div class="info-alt">Aberto\npara lances</div></li>
      <li class="sponsor">no</li>
      <li class="event"><p class="segment">Diversos</p><div class="info-alt">b</div><div class="info">a</div></li></ul>""")
    assert found == [
        {"page_id": 1, "event_no": 1, "title": "Leilão A", "link": "https://x.example/leilao/12/lote/3", "auction_id": 12,
         "segment": "imóveis", "lots": 4, "category": "Online", "status": "Abertopara lances"},
        {"page_id": 1, "event_no": 2, "title": None, "link": None, "auction_id": None, "segment": None, "lots": None,
         "category": None, "status": "a"}]


def test_units_and_single_cards(spark):
    found = rows(spark, "listing", """
      <li class="result"><div class="card" id="7"><a class="ad" href="/p/7" title="Loft in via A 1, B &amp; C"></a>
        <div class="unit"><div class="unit-title"> Bilocale\n</div><span class="unit-price">&euro; 484.035</span>
          <div class="feature" data-type="surface">83 m²</div><div class="feature" data-type="rooms">5+</div></div>
        <div class="unit"><img src="u.jpg"></div></div></li>
      <li class="result"><div class="card" id="x"><a class="ad" title="Attico all'asta in via D"></a><div class="price">Prezzo su richiesta</div>
        <div class="feature"><svg><use xlink:href="#bath"></use></svg> 3+</div><div class="feature"><svg><use xlink:href="#odd"></use></svg> 1</div></div></li>""")
    assert [(r["result_no"], r["unit_no"], r["project_id"], r["typology"], r["price"], r["surface"], r["rooms"], r["bathrooms"], r["photo"])
            for r in found] == [(1, 1, 7, "Bilocale", Decimal("484035.00"), 83.0, "5+", None, None),
                                (1, 2, 7, "Loft", None, None, None, None, "u.jpg"),
                                (2, None, None, "Attico", None, None, None, "3+", None)]
    assert found[0]["link"] == "https://x.example/p/7" and found[2]["link"] is None


def test_shop_items_and_chords(spark):
    items = rows(spark, "shop", """<li class="item"><a class="go" href="q?a=1&amp;b=2"><h2 class="title">Mugo 16&quot;</h2></a>
      <s class="old-price"><span class="amount">5.951</span></s><div class="now"><span class="amount">1.175,90</span></div></li><li class="item"></li>""")
    assert [(r["title"], r["original_price"], r["price"], r["link"]) for r in items] == [
        ('Mugo 16"', Decimal("5951.00"), Decimal("1175.90"), "https://x.example/a/q?a=1&b=2"), (None, None, None, None)]
    chords = rows(spark, "chord", """<table class="chords"><tr><td><b>Symbol</b></td></tr><tr><th>no cell</th></tr>
      <tr><td><b>G#6</b><br><b>G# x</b><b>F</b><a class="alias">G#M</a> <a class="alias">Gm</a></td><td><audio id="s1"></audio><img alt="G#6 chord frets: 2, x, 3"></td></tr>
      <tr><td><b>D</b></td><td><img alt="D"></td></tr></table>""")
    assert [(r["chord_no"], r["symbol"], r["name"], r["family"], r["aliases"], r["audio_ids"], r["frets"]) for r in chords] == [
        (1, "G#6", "G# x", "F", ["G#M", "Gm"], ["s1"], ["2", "x", "3"]), (2, "D", None, None, [], [], None)]


def test_both_event_tables_carry_one_load_time(spark, sf001, tmp_path):
    from quarry.plans.web import auction_event_records

    for day in ("2024-01-01", "2024-01-02"):
        events = auction_event_records(spark, sf001, str(tmp_path), f"{day} 10:00:00").count()
    for name in ("raw_events", "clean_events"):
        stored = spark.read.parquet(f"{tmp_path}/auctions/{name}").groupBy("loaded_at").count().collect()
        assert {r[0]: r[1] for r in stored} == {dt.datetime(2024, 1, d, 10): events for d in (1, 2)} and events > 0
