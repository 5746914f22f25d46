"""Demand rollup subtotals with repeat customers across months, states and categories."""

import random

from freightlens.queries.marts import demand_rollup
from freightlens.queries.plain_sql import load_sql
from freightlens.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from tests.builders import make_item, order, write_tables
from tests.comparison import assert_matches_sql


def test_repeat_customer_is_counted_once_per_subtotal(spark, tmp_path):
    rng, order_indices = random.Random(5), range(300)
    customer_unique_ids = [None, *(f"u{n}" for n in range(40))]
    tables = {
        ORDERS: [
            order(
                f"o{n}", "delivered", f"2018-0{rng.randint(1, 4)}-10", customer=f"c{n}"
            )
            for n in order_indices
        ],
        ITEMS: [
            make_item(
                f"o{n}",
                position,
                product=f"p{rng.randrange(8)}",
                price=rng.choice([None, 3, 7]),
            )
            for n in order_indices
            for position in range(rng.randint(1, 3))
        ],
        CUSTOMERS: [
            {
                "customer_id": f"c{n}",
                "customer_unique_id": rng.choice(customer_unique_ids),
                "customer_state": rng.choice([None, "SP", "sp", "RJ"]),
            }
            for n in order_indices
        ],
        PRODUCTS: [
            {"product_id": f"p{n}", "product_category_name": f"k{n % 4}"}
            for n in range(8)
        ],
    }
    data_dir = write_tables(tmp_path, tables, files=3)
    assert_matches_sql(
        demand_rollup(spark, data_dir), load_sql("demand_rollup"), data_dir
    )
