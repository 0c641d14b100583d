"""Run one job over a lake folder and write its outputs.

    python -m placelake.cli JOB --lake ROOT --out OUT --snapshot YYYY-MM-DD [--master local[8]]

ROOT holds the landed tables as ``<table>.parquet``; outputs go under
``OUT/<job>/`` in the layout each job's consumers read (dated snapshots,
partitions by country, city and snapshot date, gold CSV, JSON documents).
"""

from __future__ import annotations

import argparse

from placelake.plans import climate, costs, country, documents, events, gazetteer, listings, tickets
from placelake.session import build_session
from placelake.sinks.files import write_partitioned, write_snapshot
from placelake.tables import read_table


def _gazetteer(spark, lake, out, day):
    places, countries = read_table(spark, lake, "places"), read_table(spark, lake, "countries")
    gazetteer.write_gazetteer(gazetteer.gazetteer(places, countries), gazetteer.near_cities(places, countries),
                              out, day)


def _tickets(spark, lake, out, day):
    catalog = read_table(spark, lake, "ticket_catalog")
    published = read_table(spark, lake, "published_cities")
    write_snapshot(tickets.ticket_duplicate_ids(catalog), f"{out}/duplicate_ids/{day}", "csv")
    tickets.write_vocabulary(tickets.ticket_subcategories(catalog), f"{out}/subcategories/{day}")
    write_snapshot(tickets.ticketed_events(catalog, published), f"{out}/events/{day}", "csv")


def _simple(job, writer):
    def run(spark, lake, out, day):
        writer(job(spark, lake), out, day)
    return run


JOBS = {
    "gazetteer": _gazetteer,
    "monthly_climate": _simple(climate.monthly_climate_job, climate.write_monthly_climate),
    "city_tags": _simple(climate.city_tags_job, lambda df, out, day: climate.write_city_tags(df, f"{out}/{day}")),
    "country_tags": _simple(country.country_tags_job,
                            lambda df, out, day: country.write_country_tags(df, f"{out}/{day}")),
    "city_costs_matched": _simple(costs.city_costs_matched_job, costs.write_city_costs),
    "country_costs": _simple(costs.country_costs_job, costs.write_country_costs),
    "indicator_series": _simple(country.indicator_series_job, country.write_figures),
    "tax_rates": _simple(country.tax_rates_job, country.write_figures),
    "community_events": _simple(events.community_events_job,
                                lambda df, out, day: events.write_event_snapshot(df, f"{out}/{day}")),
    "ticketed_events": _tickets,
    "json_listings": _simple(listings.json_listings_job, listings.write_listings),
    "xml_listings": _simple(listings.xml_listings_job, listings.write_listings),
    "city_documents": _simple(documents.city_documents_job,
                              lambda df, out, day: documents.write_documents(df, f"{out}/{day}")),
    "country_documents": _simple(documents.country_documents_job,
                                 lambda df, out, day: documents.write_documents(df, f"{out}/{day}")),
    "listing_changes": _simple(listings.listing_changes_job,
                               lambda df, out, day: write_partitioned(df, out, ["partner"], day, fmt="parquet")),
}


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--lake", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--snapshot", required=True)
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(args.master)
    JOBS[args.job](spark, args.lake.rstrip("/"), f"{args.out.rstrip('/')}/{args.job}", args.snapshot)


if __name__ == "__main__":
    main()
