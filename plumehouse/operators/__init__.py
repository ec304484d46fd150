"""General-purpose DataFrame operators that Spark does not provide.

Each returns exact results and keeps its work distributed across the cluster when keys are heavily skewed.
"""
