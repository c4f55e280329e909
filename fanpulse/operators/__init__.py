"""DataFrame-to-DataFrame transformations.

Operators take no paths and do not modify tables. Most are lazy; those that rank globally or detect skewed keys
run Spark jobs eagerly, and may materialize an intermediate result in scratch space.
"""
