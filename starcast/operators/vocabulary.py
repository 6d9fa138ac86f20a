"""One-hot, multi-hot and dummy encoding of strings. The vocabulary is a DataFrame, so it can be any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr

from starcast.operators.ordering import number_rows
from starcast.runtime import broadcast_if_small
from starcast.sources import files

ENTRIES_SCHEMA = "value string, n long, idx int"


@dataclass(frozen=True)
class Vocabulary:
    """A column's distinct values, stored in ``entries`` as ``(value, n, idx)`` and indexed from 0 in byte order."""

    entries: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: Column | str) -> Vocabulary:
        """Build a vocabulary from the non-null values of ``column``, which may be a generator such as ``explode``."""
        counts = (
            df.select(column)
            .toDF("value")
            .filter("value IS NOT NULL")
            .groupBy("value")
            .count()
        )
        indexed, size = number_rows(counts, ["value"], "idx")
        return cls(indexed.selectExpr("value", "count AS n", "int(idx) AS idx"), size)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary written by ``save``."""
        size = files.read_json(spark, f"{path}/_vocabulary.json")["size"]
        return cls(spark.read.schema(ENTRIES_SCHEMA).parquet(path), size)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary to a new directory as Parquet."""
        self.entries.write.parquet(path)
        files.write_json(spark, f"{path}/_vocabulary.json", {"size": self.size})

    def one_hot(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``idx``, the one-hot index of ``column``. It is null for null or out-of-vocabulary values."""
        index_lookup = self.entries.selectExpr(f"value AS {column}", "idx")
        return df.join(broadcast_if_small(index_lookup, self.size), column, "left")

    def multi_hot(self, df: DataFrame, key: str, values: Column) -> DataFrame:
        """Return ``(key, indices)`` with the sorted vocabulary indices of each row's ``values``."""
        encoded = self.one_hot(
            df.select(key, explode_outer(values).alias("value")), "value"
        )
        return encoded.groupBy(key).agg(
            expr("sort_array(collect_list(idx)) AS indices")
        )

    @property
    def n_dummies(self) -> int:
        """The number of dummy variables. The last value is dropped as the reference category."""
        return max(self.size - 1, 0)

    def dummy_code(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Dummy-encode ``column`` as the 0/1 array ``output_col``, and flag unknown values in ``<column>_unseen``."""
        dummies_expr = f"transform(array_repeat(0, {self.n_dummies}), (zero, position) -> int(position <=> idx))"
        new_cols = {
            output_col: expr(dummies_expr),
            f"{column}_unseen": expr(f"{column} IS NOT NULL AND idx IS NULL"),
        }
        return self.one_hot(df, column).withColumns(new_cols).drop("idx")

    def dummy_values(self) -> list[str]:
        """Collect the values that have a dummy variable, in index order. The list is as long as one encoded row."""
        return [
            value for _, value in sorted(self.entries.select("idx", "value").collect())
        ][: self.n_dummies]
