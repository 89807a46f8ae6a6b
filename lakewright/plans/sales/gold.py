"""Additional gold tables, derived after a full build from the lake's stored layers, never from source systems."""

from pyspark.sql import SparkSession

from lakewright.plans.customers.crm import segment_history
from lakewright.plans.governance.lineage import LakeRun
from lakewright.plans.patterns.behaviour import build_purchase_features
from lakewright.plans.sales.bronze import bronze_name, read_changes, read_source_tables
from lakewright.plans.sales.marts import revenue_by_segment, revenue_cube
from lakewright.plans.sales.silver import (
    CUSTOMERS_PATH,
    PRODUCT_CROSSWALK_PATH,
    TRANSACTIONS_PATH,
    read_silver,
)
from lakewright.plans.sales.star import build_lake_star
from lakewright.workspace import scratch_scope

CRM_EVENTS = bronze_name("crm_events")


def build_marts(spark: SparkSession, root: str, schema: str, as_of: str) -> None:
    """Publish the star schema, the revenue marts, the segment history and the customer features in ``schema``.

    ``as_of`` is the reference date for customer ages and the cutoff for purchase features.
    """
    sales, customers, products = read_silver(spark, root)
    (events,) = read_source_tables(read_changes(spark, root), root, ["crm_events"])
    build_lake_star(spark, root, schema, as_of)
    with LakeRun(spark, root, "marts") as run, scratch_scope(spark):
        by_segment = revenue_by_segment(sales, customers, events)
        marts = {
            "revenue_cube": (
                revenue_cube(sales, products),
                [TRANSACTIONS_PATH, PRODUCT_CROSSWALK_PATH],
            ),
            "revenue_by_segment": (
                by_segment,
                [TRANSACTIONS_PATH, CUSTOMERS_PATH, CRM_EVENTS],
            ),
            "segment_history": (segment_history(events), [CRM_EVENTS]),
            "customer_features": (
                build_purchase_features(sales, customers, as_of),
                [TRANSACTIONS_PATH, CUSTOMERS_PATH],
            ),
        }
        for name, (df, inputs) in marts.items():
            run.publish(f"gold/{name}", df, inputs, schema)
