"""Figures of scraped pages: worked cases by hand, and the test archive read with regular expressions."""

import datetime as dt
import html
import re

import pytest

from placelake.plans import figure_pages
from placelake.tables import read_table

OLD, NEW = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
HEAD = '<table class="table side"><tr><td>Chile</td><td>0</td></tr></table><table class="table table-hover table-heatmap">'


def page(number, day, *rows, head=HEAD, series="tax"):
    """A made-up page; each row is a list of cells."""
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return number, day, series, f"{head}<tr><th>Country</th></tr>{body}</table>" if head else None


@pytest.fixture()
def countries(spark):
    return spark.createDataFrame(
        [("Chile", "CL", "CHL", 5), ("CHILE", "XX", "AAA", 9), ("Niger", "NE", "NER", 7), ("Ne", "XY", "XYZ", 8)],
        "name string, country_2_code string, country_3_code string, geonameid long")


def test_newest_values_and_codes(spark, countries):
    pages = [
        page(1, OLD, ['<a href="/c"> Chile </a> <i>old</i>', "10", "1", "Dec/23", "percent"],
             ["chile", "<a>7</a> *", "", "2023", ""], ["Euro Area", "1", "1", "Dec/23", ""], ["ner", "45d", "", "Dec/23", "b"]),
        page(2, NEW, ["Chile&nbsp;", "\n 11 <br>", "1", "Dec/23", " percent "], ["Chile", "9", "1", "Dec/23", "a"],
             ["UK", "n/a", "", "Dec/23", "a"], ["uk", "2", "", "Dec/23", "a"], ["ne", "3", "", "Dec/23", "a"], ["Cut"]),
        page(3, NEW, head=None), page(4, NEW, head='<table class="table table-hover">')]
    rows = spark.createDataFrame(pages + pages[:1], "page_id long, landed_on date, series string, html string")
    history = figure_pages.figure_history(rows, countries)
    assert {tuple(r) for r in history.collect()} == {
        ("tax", "Chile", "Dec/23", "CHL", 11.0, "percent", NEW), ("tax", "chile", "2023", "CHL", 7.0, "", OLD),
        ("tax", "ner", "Dec/23", "NER", None, "b", OLD), ("tax", "UK", "Dec/23", "GBR", None, "a", NEW),
        ("tax", "uk", "Dec/23", None, 2.0, "a", NEW), ("tax", "ne", "Dec/23", "XYZ", 3.0, "a", NEW),
        ("tax", "Cut", None, None, None, None, NEW)}
    assert {tuple(r) for r in figure_pages.names_without_code(history).collect()} == {("uk", 1), ("Cut", 1)}
    assert {r["page_id"] for r in figure_pages.pages_without_table(rows).collect()} == {3, 4}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_read_with_regular_expressions(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    best = {}
    for row in read_table(spark, root, "figure_pages").collect():
        table = re.search('(?s)<table class="table table-hover table-heatmap">(.*?)</table>', row["html"] or "")
        for tr in re.findall("(?s)<tr[^>]*>(.*?)</tr>", table[1] if table else ""):
            cells = []
            for td in re.findall("(?s)<td[^>]*>(.*?)</td>", tr):
                link = re.search("(?s)<a[^>]*>(.*?)</a>", td)
                cells.append(html.unescape(re.sub("<[^>]*>", "", link[1] if link else td)).strip())
            if cells and not re.search("(?i)euro|micronesia", cells[0]):
                value = float(cells[1]) if re.fullmatch(r"-?[\d.]+", cells[1]) else None
                key = row["series"], cells[0], cells[3]
                rank = row["landed_on"], value is not None, value or 0, [-ord(c) for c in cells[4]]
                if key not in best or rank > best[key][0]:
                    best[key] = rank, (value, cells[4], row["landed_on"])
    got = figure_pages.figure_history_job(spark, root).collect()
    assert {tuple(r)[:3]: tuple(r)[4:] for r in got} == {k: v for k, (_, v) in best.items()}
    assert len(got) == len(best) > 50
