"""DataFrame-to-DataFrame transformations.

Operators are independent of input and output paths. Those that iterate or reuse an intermediate
result checkpoint it to the directory set by ``spark.checkpoint.dir``.
"""
