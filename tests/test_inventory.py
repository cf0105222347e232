from pathlib import Path

import pytest

from cartmill.errors import EmptyTable
from cartmill.plans import inventory
from cartmill.schema import CUSTOMERS, SHIPMENTS
from tests.support.results import rows_of, collect_values
from tests.support.tables import SMALL_SHOP, write_table


def test_table_counts_are_null_for_missing_and_corrupt_tables(spark, tmp_path: Path):
    write_table(tmp_path / "shop_customers.parquet", CUSTOMERS, SMALL_SHOP["customers"])
    write_table(tmp_path / "shop_shipments.parquet", SHIPMENTS, [])
    # Write an intentionally corrupt Parquet file.
    (tmp_path / "shop_orders.parquet").write_text("this is not Parquet")
    assert dict(rows_of(inventory.table_counts(spark, tmp_path))) == {
        "shop_customers": 3,
        "shop_products": None,
        "shop_orders": None,
        "shop_order_items": None,
        "shop_reviews": None,
        "shop_shipments": 0,
    }


@pytest.mark.parametrize("table", ["customers", "products"])
def test_collect_entity_ids_requires_customers_and_products(spark, make_shop, table):
    with pytest.raises(EmptyTable, match=table):
        inventory.collect_entity_ids(spark, make_shop(**{table: []}))


def test_collect_entity_ids_allows_empty_orders_table(spark, make_shop):
    ids_df = inventory.collect_entity_ids(spark, make_shop(orders=[]))
    assert set(collect_values(ids_df, "entity")) == {"customers", "products"}


@pytest.mark.parametrize(
    ("wanted", "found"),
    [
        ([], [100, 101, 102, 103]),
        ([102, 100, 102, 555], [100, 102]),
        ([555], []),
        ([103, *range(102, 3000)], [102, 103]),
    ],
)
def test_orders_info_filters_by_order_ids(spark, small, wanted, found):
    assert (
        collect_values(
            inventory.orders_info(spark, small, order_ids=wanted), "order_id"
        )
        == found
    )


def test_run_sql_queries_store_tables(spark, small):
    query = "SELECT sum(quantity) FROM Orders JOIN Order_Items USING (order_id)"
    assert inventory.run_sql(spark, small, query=query).first()[0] == 10
