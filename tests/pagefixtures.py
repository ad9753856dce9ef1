"""Built stored pages for extraction tests: made-up listings in the portal's markup."""

from __future__ import annotations

import datetime

from rentscope.schemas import LISTING_PAGES, SEARCH_REGIONS

REGIONS = [("caba", "capital-federal", True, 50), ("avellaneda", "avellaneda", False, 3)]
URL = "https://portal.example/departamento-alquiler-localidad-{slug}-orden-masnuevos-pagina-{n}"


def card(i: str, place: str = "Palermo Soho, Palermo", price: str = "650.000") -> str:
    return (f'<div class="listing__item"><a data-item-card="{i}" href="/listing--{i}">'
            f'<p class="card__price"><span class="card__currency">$</span> {price}'
            f"\n<span class=\"card__expenses\">+ $ 90.000\n expensas</span></p>"
            f'<p class="card__address">Calle {i}</p>'
            f'<p class="card__title--primary">Departamento en Alquiler en {place}</p>'
            f'<ul><li><i class="basico1-icon-superficie_cubierta"></i><span>43,5 m²</span></li>'
            f'<li><i class="basico1-icon-cantidad_dormitorios"></i><span>1 dorm.</span></li></ul>'
            f'<h2 class="card__title">Dos ambientes {i}</h2></a></div>')


def page(ids) -> str:
    return "<html><body>" + "".join(card(i) for i in ids) + "</body></html>"


def pages_rows():
    """(page_id, region, run_id, page_no, url, status, fetched_at, html) rows.

    caba run r1: page 2 fails at first and is retried hours later; page 3
    repeats ids until the early stop; page 60 is beyond the cap.
    avellaneda run a1 repeats ids, which are real data there; page 2's
    latest attempt is a page without cards.
    """
    t0 = datetime.datetime(2025, 9, 1, 8, 0, 0)
    s = datetime.timedelta(seconds=3)
    def caba(n):
        return URL.format(slug="capital-federal", n=n)

    def ave(n):
        return URL.format(slug="avellaneda", n=n)
    return [
        (1, "caba", "r1", 1, caba(1), 200, t0, page(["1", "2", "3"])),
        (2, "caba", "r1", 2, caba(2), 500, t0 + s, "<html>error</html>"),
        (3, "caba", "r1", 3, caba(3), 200, t0 + 2 * s, page(["1", "2", "3", "1", "2", "9"])),
        (4, "caba", "r1", 60, caba(60), 200, t0 + 3 * s, page(["60"])),
        (5, "caba", "r1", 5, caba(5), 404, t0 + 4 * s, None),
        (6, "avellaneda", "a1", 1, ave(1), 200, t0, page(["7", "7"])),
        (7, "avellaneda", "a1", 2, ave(2), 200, t0 + s, page(["8"])),
        (8, "elsewhere", "x1", 1, caba(1), 200, t0, page(["99"])),
        (9, "caba", "r1", 2, caba(2), 200, t0 + datetime.timedelta(hours=5), page(["4", "5"])),
        (10, "avellaneda", "a1", 2, ave(2), 200, t0 + datetime.timedelta(hours=6),
         "<html><body>sin resultados</body></html>"),
    ]


def pages_df(spark, rows=None):
    return spark.createDataFrame(rows or pages_rows(), LISTING_PAGES)


def regions_df(spark):
    return spark.createDataFrame(REGIONS, SEARCH_REGIONS)
