"""Integer encoding of class labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.frames import create_literal_frame
from trendloom.operators.sampling import count_rows_per_class


@dataclass(frozen=True)
class LabelCodes:
    """A label encoder that maps each class name to its zero-based index."""

    names: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame, label_col: str = "label") -> "LabelCodes":
        """Assign codes to the distinct labels in alphabetical order."""
        return cls(tuple(count_rows_per_class(df, label_col)))

    @classmethod
    def from_table(cls, codes: DataFrame) -> "LabelCodes":
        """Load the encoding from a table produced by ``as_table``."""
        return cls(tuple(row.label for row in codes.orderBy("label_id").collect()))

    def __len__(self) -> int:
        return len(self.names)

    def encode(self, label_col: str = "label") -> Column:
        """Map labels to integer codes, returning null for unknown labels."""
        position = F.array_position(self.as_array(), F.col(label_col))
        return (F.nullif(position, F.lit(0)) - 1).cast("int")

    def decode(self, code: Column) -> Column:
        """Map integer codes back to class names."""
        return F.get(self.as_array(), code)

    def as_array(self) -> Column:
        """Return the class names as a literal array column."""
        return F.array(*map(F.lit, self.names)).cast("array<string>")

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table with one ``(label_id, label)`` row per class."""
        return create_literal_frame(
            spark, enumerate(self.names), "label_id int, label string"
        )
