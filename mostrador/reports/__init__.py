"""Reports built on a :class:`mostrador.star.StarSchema`.

Window partitions in this package are bounded by the calendar or a low-cardinality column, such as one
row per month. Partitions that grow with data volume use :mod:`mostrador.operators.ordering` instead.
"""
