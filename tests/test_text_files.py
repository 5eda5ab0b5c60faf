"""Loading headerless pipe-delimited text files and registering the panel table."""

from cohortlens.plans import tables
from cohortlens.session import run_dir
from cohortlens.sources.layout import PANEL_COLUMNS, panel_schema
from cohortlens.sources.published import publish, register_table


def test_registered_table_serves_sql(spark, sf001):
    root = f"{run_dir(spark, 'catalog')}/panel"
    publish(tables.panel(spark, sf001).select(*PANEL_COLUMNS), root)
    register_table(spark, "panel_current", root, schema=panel_schema())
    n = spark.sql("SELECT count(*) FROM panel_current WHERE zero_bal_code = '06'").first()[0]
    assert n == tables.panel(spark, sf001).where("zero_bal_code = '06'").count()
    publish(tables.panel(spark, sf001).select(*PANEL_COLUMNS).limit(10), root)
    register_table(spark, "panel_current", root, schema=panel_schema())
    assert spark.table("panel_current").count() == 10
