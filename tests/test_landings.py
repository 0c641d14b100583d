"""Keyed landings read back from their files, and a job that runs on one."""

import datetime as dt

import pytest
from placelake.sources import landings

HEADERS = {name: ",".join(c.split()[0] for c in schema.split(", ")) for name, schema in
           (("costs", landings.COSTS), ("figures", landings.FIGURES), ("daily", landings.DAILY), ("air", landings.AIR),
            ("hourly", landings.HOURLY))}


@pytest.fixture()
def snapshot(tmp_path):
    """A small made-up landing with line breaks and quotes in texts, and a series of two part files."""
    files = {
        "city/12.csv": (HEADERS["costs"], '"Tea\n(big), ""x""",Rome,Italy,ITA,2.5,2023-10-11', "Tea,,,,,"),
        "country/12.csv": (HEADERS["costs"], "Tea,,Italy,ITA,3,2023-10-11"),
        "yearly/a+b %C3%A9.csv": (HEADERS["figures"], "ITA,,\"{'2020': 1.5}\",,,,", 'ITA,,"",,,,'),
        "scraped/tax.csv/part-0.csv": (HEADERS["figures"], ",Italy,,5,,Dec/23,%"),
        "scraped/tax.csv/part-1.csv": (HEADERS["figures"], ",Spain,,,,Dec/23,%"),
        "7/daily.csv": (HEADERS["daily"], "2023-01-01,UTC,2023-01-01T07:00:00,,3.5,0"),
        "7/air.csv": (HEADERS["air"], "2023-01-01T00:00:00,UTC,", "2023-01-01T01:00:00,UTC,9"),
        "7/hourly.csv": (HEADERS["hourly"], "2023-01-01T00:00:00,UTC,50,60"),
    }
    for name, lines in files.items():
        path = tmp_path / "11-10-2023" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(tmp_path / "11-10-2023")


def test_rows_and_missing_values_per_file(spark, snapshot):
    day = dt.date(2023, 10, 11)
    assert {tuple(r) for r in landings.manifest_of(spark, snapshot).collect()} == {
        ("city_cost", "12", day, 2, 1), ("country_cost", "12", day, 1, 0), ("yearly_figure", "a+b %C3%A9", day, 2, 1),
        ("scraped_figure", "tax", day, 2, 1), ("daily", "7", day, 1, 0), ("air", "7", day, 2, 1)}
    row = landings.read_costs(spark, snapshot).where("level = 'city' AND cost > 0").first()
    assert (row["item_id"], row["item_name"], row["cost"]) == (12, 'Tea\n(big), "x"', 2.5)
    row = landings.read_daily_weather(spark, snapshot).first()
    assert (row["city_id"], row["sunrise"], row["sunset"]) == (7, dt.datetime(2023, 1, 1, 7), None)


def test_other_columns_fail_the_read(spark, snapshot):
    with open(f"{snapshot}/7/air.csv", "w", encoding="utf-8") as file:
        file.write("timezone,timestamp,european_aqi\nUTC,2023-01-01T00:00:00,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        landings.read_air(spark, snapshot).collect()
