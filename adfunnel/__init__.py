"""A/B-experiment metrics over a mobile-advertising funnel, as Spark jobs.

Subpackages: ``sources`` (readers and the stored hourly fact), ``functions``
(column rules), ``operators`` (stages, aggregations, lookups), ``plans``
(jobs over a folder of tables) and ``streaming`` (the same fed by streams).
"""
