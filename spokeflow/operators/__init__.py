"""DataFrame-to-DataFrame transformations, independent of paths and table names.

Most are lazy and only build a query plan. Those that iterate, reuse an intermediate result, or choose a plan based
on the data trigger Spark jobs when called.
"""
