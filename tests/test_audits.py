import pytest

from strata.plans import coffee, lending


def test_tables_can_be_named_in_the_catalog(spark, sf001):
    batch = coffee.CoffeeBatch.from_folder(spark, sf001, label="test-catalog")
    batch.table("dim_franchises")
    batch.wh.register("coffee.dim_franchises")
    assert spark.table("coffee.dim_franchises").count() == batch.table("dim_franchises").count()
    # a new snapshot re-points the name
    batch.write("dim_franchises")
    batch.wh.register("coffee.dim_franchises")
    assert spark.sql("SELECT count(*) FROM coffee.dim_franchises").first()[0] == batch.table("dim_franchises").count()
