from pyspark.sql.functions import create_map, lit

from halfspace.llm.texts import deduplicate_documents
from tests.rows import values


def test_deduplication_breaks_ties_independently_of_row_order(spark):
    df = spark.range(9, numPartitions=1).selectExpr(
        "1L AS doc_id", "if(id < 8, 'b', 'a') AS text", "id AS row"
    )
    df = df.withColumn("tags", create_map(lit("row"), "row"))
    single_partition_rows, multi_partition_rows = (
        values(deduplicate_documents(df.repartition(n, "row")), "text", "row")
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows and [
        text for text, _ in single_partition_rows
    ] == ["b"]
