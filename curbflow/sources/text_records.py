"""Type casting for ride records whose fields are all nullable strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from curbflow.functions.numbers import parse_number
from curbflow.schemas import RIDE, is_text


def cast_text_records(records: DataFrame) -> DataFrame:
    """Cast the numeric ride columns. Unparseable values become null and are counted in `failed_fields`."""
    numeric_types = {
        field.name.lower(): field.dataType for field in RIDE if not is_text(field)
    }
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in numeric_types))
    return (
        records.withColumn("_nulls_before", null_count)
        .withColumns(
            {
                name: parse_number(name, data_type)
                for name, data_type in numeric_types.items()
            }
        )
        .withColumn("failed_fields", null_count - col("_nulls_before"))
        .drop("_nulls_before")
    )
