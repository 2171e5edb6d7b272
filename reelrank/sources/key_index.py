"""A hash-partitioned lookup table that limits the data scanned by small micro-batches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from reelrank.runtime import new_work_folder

BUCKET_ROWS = 100_000
# Maximum number of appends before the index is rebuilt to compact small files.
MAX_ADDITIONS = 200


class KeyIndex:
    """A private copy of ``df`` in the shared work directory, partitioned by a hash of ``key``."""

    def __init__(self, df: DataFrame, key: str):
        self._spark = df.sparkSession
        self._key = key
        self._schema = df.schema
        self._build(df)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the batch's keys hash to, pruning other partitions."""
        buckets = [
            bucket for (bucket,) in batch_df.select(self._bucket()).distinct().collect()
        ]
        return self._table.filter(col("bucket").isin(buckets)).drop("bucket")

    def add(self, df: DataFrame) -> None:
        """Append rows. If this fails, the index must be rebuilt."""
        self._n_additions += 1
        if self._n_additions > MAX_ADDITIONS:
            self._build(self._table.drop("bucket").unionByName(df))
        else:
            self._write(df)

    def _build(self, df: DataFrame) -> None:
        self._path = new_work_folder(self._spark, "index")
        self._n_buckets, self._n_additions = (
            max(1, math.ceil(df.count() / BUCKET_ROWS)),
            0,
        )
        self._write(df)

    def _write(self, df: DataFrame) -> None:
        bucketed = df.select(*self._schema.names, self._bucket())
        bucketed.repartition("bucket").write.parquet(
            self._path, "append", partitionBy="bucket"
        )
        self._table = self._spark.read.schema(bucketed.schema).parquet(self._path)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._key), self._n_buckets).alias("bucket")
