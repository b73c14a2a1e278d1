"""Ordinal encoding of categories in order of first appearance."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.ml.stage import Learner, Stage
from pricewright.operators.ranking import with_row_number
from pricewright.runtime.joins import lookup_join

UNSEEN_CODE = -1


@dataclass(eq=False)
class FirstSeenIndexerModel(Stage):
    """Adds ``COLUMN_code``, which is -1 for unseen categories. The mapping is a DataFrame, so it can be any size."""

    column: str
    codes: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        code_col = f"{self.column}_code"
        return lookup_join(
            dataset, self.codes.select(self.column, code_col), [self.column]
        ).fillna({code_col: UNSEEN_CODE})


@dataclass(eq=False)
class FirstSeenIndexer(Learner):
    """Assigns zero-based codes to a column's distinct values, ordered by each value's minimum ``sample_id``."""

    column: str

    def _fit(self, dataset: DataFrame) -> FirstSeenIndexerModel:
        first_seen = dataset.groupBy(self.column).agg(
            F.min("sample_id").alias("first_sample_id")
        )
        return FirstSeenIndexerModel(
            self.column,
            with_row_number(
                first_seen, ["first_sample_id", self.column], f"{self.column}_code"
            ),
        )
