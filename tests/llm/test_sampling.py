import pytest
from pyspark.sql.functions import col, lit, nullif, xxhash64

from holdfast.llm.sampling import sample_distinct
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    ("n_rows", "n_values", "size"),
    [
        (5000, 5000, 20),
        (5000, 30, 20),
        (5000, 7, 20),
        (10, 10, 20),
        (0, 1, 20),
        (50, 50, 0),
    ],
)
def test_sample_distinct_matches_full_sort_by_hash(spark, n_rows, n_values, size):
    value = nullif(col("id") % n_values, lit(0))
    df = spark.range(n_rows, numPartitions=5).select(value.alias("value"))
    sorted_rows = df.distinct().orderBy(xxhash64("value")).collect()
    assert_rows_equal(sample_distinct(df, size), sorted_rows[:size])
