"""The page parser: card selection, field lookup and HTML5 tree rules."""

import datetime

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from rentscope.functions.cards import PAGES_AT_ONCE, parse_batches, parse_page
from rentscope.schemas import PARSED_CARDS

# Made-up card markup in the portal's layout, for the tests.
CARD = """
<div class="listing__item">
  <a data-item-card="101" href="/listing--101">
    <p class="card__price"><span class="card__currency">$</span> 650.000
      <span class="card__expenses">+ $ 90.000
        expensas</span></p>
    <p class="card__address">Calle Uno 100</p>
    <p class="card__title--primary">Departamento en Alquiler en Palermo Soho, Palermo</p>
    <ul>
      <li><i class="basico1-icon-superficie_cubierta"></i><span>43,5 m² cubie.</span></li>
      <li><i class="basico1-icon-cantidad_dormitorios"></i><span>1 dorm.</span></li>
    </ul>
    <h2 class="card__title">Dos ambientes con balcón</h2>
  </a>
</div>
"""


def test_full_card():
    [c] = parse_page(f"<html><body>{CARD}</body></html>")
    assert c["has_anchor"] and c["id"] == "101" and c["href"] == "/listing--101"
    assert c["address"] == "Calle Uno 100"
    assert c["title"] == "Dos ambientes con balcón"
    assert c["location_text"] == "Departamento en Alquiler en Palermo Soho, Palermo"
    assert c["currency"] == "$"
    assert c["expenses_text"] == "+ $ 90.000\n        expensas"
    assert c["price_text"].startswith("$ 650.000")
    assert c["area_text"] == "43,5 m² cubie."
    assert c["bedrooms_text"] == "1 dorm."


def test_no_anchor_and_missing_fields():
    html = '<div class="listing__item promo"><p class="card__title">Publicidad</p></div>'
    [c] = parse_page(html)
    assert c["has_anchor"] is False and c["id"] is None and c["href"] is None
    assert c["title"] == "Publicidad"
    assert c["address"] is None and c["price_text"] is None and c["area_text"] is None


def test_anchor_without_id_and_class_tokens():
    html = ('<div class="x listing__item  y"><a href="/a"><p class="card__title big">T</p>'
            '<p class="card__title--primary">L</p></a></div>'
            '<div class="listing__item-ad"><a data-item-card="9" href="/b"></a></div>')
    cards = parse_page(html)
    assert len(cards) == 1
    assert cards[0]["id"] is None and cards[0]["href"] == "/a"
    assert cards[0]["title"] == "T" and cards[0]["location_text"] == "L"


def test_entities_and_unstripped_location():
    html = ('<div class="listing__item"><a data-item-card="1" href="/x?a=1&amp;b=2">'
            '<p class="card__address">  Av.&nbsp;Siempre Viva &amp; 742 </p>'
            '<p class="card__title--primary">Departamento en Alquiler en Belgrano&nbsp;</p>'
            '</a></div>')
    [c] = parse_page(html)
    assert c["href"] == "/x?a=1&b=2"
    assert c["address"] == "Av. Siempre Viva & 742"
    assert c["location_text"] == "Departamento en Alquiler en Belgrano "


def test_unclosed_p_and_li():
    html = ('<div class="listing__item"><a data-item-card="2" href="/y">'
            '<p class="card__price">$ 100.000'
            '<p class="card__address">Calle 2'
            '<ul><li><i class="basico1-icon-superficie_cubierta"></i><span>50 m²</span>'
            '<li><i class="basico1-icon-cantidad_dormitorios"></i><span>2 dorm.</span>'
            '</ul><h2 class="card__title">Titulo</h2></a></div>')
    [c] = parse_page(html)
    assert c["price_text"] == "$ 100.000"
    assert c["address"] == "Calle 2"
    assert c["area_text"] == "50 m²" and c["bedrooms_text"] == "2 dorm."
    assert c["title"] == "Titulo"


def test_icon_without_span():
    html = ('<div class="listing__item"><a data-item-card="3" href="/z"><ul>'
            '<li><i class="basico1-icon-superficie_cubierta"></i></li>'
            '<li><i class="basico1-icon-cantidad_dormitorios"></i><span>Monoam.</span></li>'
            '</ul></a></div>')
    [c] = parse_page(html)
    assert c["area_text"] is None and c["bedrooms_text"] == "Monoam."


def test_cards_in_comments_and_scripts_are_not_cards():
    html = (f"<!-- {CARD} --><script type='text/template'>{CARD}</script>"
            f"<div>{CARD}</div>")
    assert len(parse_page(html)) == 1


# Made-up faulty markup; each page must give two cards with these ids, links, titles and addresses.
SECOND = ('<div class="listing__item"><a data-item-card="2" href="/l-2"><h2 class="card__title">Dos</h2>'
          '<p class="card__address">Calle 2</p></a></div>')


@pytest.mark.parametrize("first", [
    '<div class="listing__item""><a data-item-card="1" href="/l-1">{fields}</a></div>',
    "<div class=listing__item title=Dueño's><a data-item-card=1 href=/l-1>{fields}</a></div>",
    '<!--><div class="listing__item"><a data-item-card="1" href="/l-1">{fields}</a></div><!--->',
    '<script>var x = "<div class=listing__item>"</script x><div class="listing__item">'
    '<a data-item-card="1" href="/l-1">{fields}</a></div>',
    '<style-guide></style-guide><div class="listing__item"><a data-item-card="1" href="/l-1">{fields}</a></div>',
    '<template><div class="listing__item"></div></template><textarea><div class="listing__item"></div></textarea>'
    '<div class="listing__item"><a data-item-card="1" href="/l-1">{fields}</a></div>',
    '<span><div class="listing__item"></span><a data-item-card="1" href="/l-1"></span>{fields}</a></div></span>',
])
def test_faulty_markup_loses_no_card(first):
    fields = '<h2 class="card__title">Uno</h3><p class="card__address">Calle 1</p>'
    found = [(c["id"], c["href"], c["title"], c["address"]) for c in parse_page(first.format(fields=fields) + SECOND)]
    assert found == [("1", "/l-1", "Uno", "Calle 1"), ("2", "/l-2", "Dos", "Calle 2")]


@pytest.mark.parametrize("icon", [
    "<svg><title/><path d='M0 0'/></svg>", "<svg viewBox='0 0 9 9'><style/><g><path/></g></svg>",
    "<svg><style>.a{fill:red}</style><script/></svg>", "<svg/>",
    "<svg><foreignObject><style>a > b {}</style></foreignObject><title/></svg>",
])
def test_inline_drawings_lose_no_card(icon):
    cards = parse_page("".join(
        f'<div class="listing__item"><a data-item-card="{i}" href="/{i}">{icon}<p class="card__address">Calle {i}</p></a></div>'
        for i in range(3)))
    assert [(c["id"], c["address"]) for c in cards] == [(str(i), f"Calle {i}") for i in range(3)]


def test_definition_lists_and_options_end_at_the_next_one():
    [c] = parse_page('<div class="listing__item"><dl><dt class="card__price">$ 100<dd class="card__expenses">$ 20'
                     '<dt class="card__address">Calle <div>Uno</div></dl>'
                     '<select><option class="card__title">Uno<option class="card__title--primary">Dos</select></div>')
    assert (c["price_text"], c["expenses_text"], c["address"]) == ("$ 100", "$ 20", "Calle Uno")
    assert (c["title"], c["location_text"]) == ("Uno", "Dos")


def test_line_ends_are_normalised():
    [c] = parse_page('<div class="listing__item">\r\n<p class="card__expenses">$ 20\r\nexpensas\rmás</p></div>')
    assert c["expenses_text"] == "$ 20\nexpensas\nmás"


def test_unclosed_table_cells():
    html = "<table><tr><td>" + SECOND + "<td>" + SECOND + "<tr><td>" + SECOND + "</table>" + SECOND
    assert [c["title"] for c in parse_page(html)] == ["Dos"] * 4


def test_entities_in_links():
    [c] = parse_page('<div class="listing__item"><a href="/l-1?x=1&region=caba&amp;y=&lt&copy=2&#38;z"></a></div>')
    assert c["href"] == "/l-1?x=1&region=caba&y=<&copy=2&z"


def test_unclosed_quote_drops_the_rest():
    assert len(parse_page(SECOND + '<div class="listing__item>' + "<p>x</p>" * 3)) == 1


def test_empty_and_cardless_pages():
    assert parse_page(None) == []
    assert parse_page("") == []
    assert parse_page("<html><body><p>Sin resultados<div>x") == []


def test_cards_in_document_order():
    html = "".join(
        f'<div class="listing__item"><a data-item-card="{i}" href="/{i}"></a></div>'
        for i in range(5))
    assert [c["id"] for c in parse_page(html)] == ["0", "1", "2", "3", "4"]


def test_parser_agrees_with_standard_library_tokenizer(data_root):
    import os

    import pyarrow.parquet as pq
    from html_stdlib import stdlib_cards
    pages = []
    for scale in ("sf0.01", "odd"):
        pages += pq.read_table(os.path.join(data_root, scale, "listing_pages.parquet"),
                               columns=["html"]).column("html").to_pylist()
    pages += pq.read_table(os.path.join(data_root, "sf0.001", "pages.parquet"),
                           columns=["html"]).column("html").to_pylist()
    assert len(pages) > 100
    for page in pages:
        assert parse_page(page) == stdlib_cards(page)


def test_tokenizer_edge_cases():
    from html_stdlib import stdlib_cards
    pages = [
        '<DIV CLASS="listing__item"><A HREF=/a?x=1&amp;y=2 data-item-card=7>x</A></DIV>',
        '<div class="listing__item"><a href="/a" href="/b" data-item-card="1"></a></div>',
        "<div class='listing__item'><a data-item-card='2' href='/q'><p class=\"card__title\">"
        "a &lt; b &amp;&amp; c</p></a></div>",
        '<div class="listing__item"><a data-item-card="3" href="/r"><br/><p/>'
        '<p class="card__address">x<div>y</div></p></a></div>',
        '<div class="listing__item"><style>.a{}</style><a data-item-card="4" href="/s">'
        '<span class="card__title">T<script>var s="<div class=listing__item>";</script></span>'
        '</a></div>',
        'text < 3 and 4 > 2 <div class="listing__item"><a data-item-card="5" href="/t"></a>',
    ]
    for page in pages:
        assert parse_page(page) == stdlib_cards(page), page


def test_large_batches_are_parsed_a_few_pages_at_a_time():
    n, at = 2 * PAGES_AT_ONCE + 7, datetime.datetime(2025, 9, 1)
    pages = pa.RecordBatch.from_pylist([
        {"page_id": i, "region": "caba", "run_id": "r", "page_no": i, "url": None, "fetched_at": at, "html": CARD if i % 2 else None}
        for i in range(n)])
    parts = list(parse_batches(iter([pages.slice(0, 0), pages]), to_arrow_schema(PARSED_CARDS)))
    assert max(len(set(p["page_id"].to_pylist())) for p in parts) == PAGES_AT_ONCE
    rows = [(r["page_id"], r["card_pos"], r["id"]) for p in parts for r in p.to_pylist()]
    assert rows == [r for i in range(n) for r in [(i, None, None), (i, 0, "101")][:1 + i % 2]]
