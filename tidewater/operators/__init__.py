"""DataFrame-in, DataFrame-out operators.

Each operator is a plain function over DataFrames that builds a logical plan
for Catalyst; none collects rows to the driver.  Operators that pick one row
per key use aggregates with map-side partial aggregation rather than window
functions, so a key that holds a large share of the rows is reduced inside
every map task before the shuffle and never lands whole in one task.
"""
