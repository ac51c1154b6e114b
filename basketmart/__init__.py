"""basketmart: retail basket analytics on Spark.

Raw grocery order data (order headers, basket lines, a product catalogue and
three small lookups) is modelled as a star schema -- one fact at grain
(order, product) and date, product and customer dimensions -- and then
measured with a KPI pack, a data-quality suite, dashboard feeds, approximate
(sketch based) aggregates and streaming jobs.

Every operator is a plain function from DataFrames to a DataFrame built from
Spark built-ins, so Catalyst plans the whole chain and the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
