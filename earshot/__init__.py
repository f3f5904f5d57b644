"""earshot: podcast listening analytics on Apache Spark.

Raw JSON-lines listening events and two seed dimensions go in; validated and
quarantined events, a de-duplicated star schema, listening sessions, KPI marts,
data-quality results, dimension history, incremental refreshes and streaming
jobs come out. Every step is a DataFrame function, so Catalyst plans and
Spark runs the whole pipeline on a cluster.
"""

__version__ = "0.1.0"
