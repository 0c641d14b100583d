"""End-to-end jobs of the places lake.

Each module holds the DataFrame-to-DataFrame functions of one domain and
``*_job(spark, root)`` entry points that read the landed tables of a lake
folder. Where SQL can state what a job returns, the module also holds that
SQL as a ``<NAME>_SQL`` constant (tables as views under their own names), so
the Spark job can be checked against an independent engine.
"""
