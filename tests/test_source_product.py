from pyspark.sql import functions as F

from frames import diff, spark_rows
from kopek.plans import jobs


def test_sources_of_a_product_add_up_to_its_day(spark, small):
    sums = ["clicks", "cost", "goals", "transactions", "revenue"]
    per_source = jobs.source_product_daily(spark, small, as_of="2021-01-14")
    assert per_source.select("source", "product").distinct().count() == per_source.count() > 0
    added = per_source.groupBy("product").agg(*(F.sum(c).cast(per_source.schema[c].dataType).alias(c) for c in sums))
    product = jobs.product_day_report(spark, small, as_of="2021-01-14").select("product", *sums)
    assert diff(spark_rows(added), spark_rows(product)) == ""
