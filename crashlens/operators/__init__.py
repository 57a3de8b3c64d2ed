"""DataFrame operators for joining, sampling, profiling, cleaning and evaluating.

Operators take column names as arguments and work on any table. A `weight` argument is a frequency
weight, the number of identical rows that each row represents, so an operator gives the same result
on a table and on its `count_patterns` output.
"""
