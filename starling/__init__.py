"""starling: dimensional modelling and sales analytics on Spark.

Raw pet-shop sales extracts become a star schema with gap-free surrogate
keys, six ranked reports and five export record shapes, all built as
distributed DataFrame plans.
"""

__version__ = "0.1.0"
