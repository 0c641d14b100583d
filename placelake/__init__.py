"""placelake: a places data lake built as Spark jobs.

Raw landings of gazetteer, weather, cost, country, housing and event feeds are
turned into clean city and country tables, matched by distance, name and
postcode, rolled up into climate profiles and descriptive tags, and shaped into
nested serving documents that stay in step with each new snapshot.

Every operator is a lazy ``DataFrame -> DataFrame`` or ``Column -> Column``
function; the jobs in :mod:`placelake.plans` compose them.
"""

__version__ = "0.1.0"
