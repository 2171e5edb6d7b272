"""Ratings analytics and collaborative filtering on Apache Spark.

``sources``    readers and writers for tables, CSV files and models
``functions``  shared column expressions
``operators``  DataFrame transformations
``kernels``    numpy routines that operators run inside tasks
``plans``      batch jobs that read inputs, run operators and publish outputs
``streaming``  Structured Streaming jobs
``queries``    predefined ``(spark, data_dir)`` entry points
``llm``        standalone operators for preprocessing text corpora
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
