"""Columns, types and keys of the marketplace's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INTEGER = IntegerType()
AMOUNT = DecimalType(10, 2)
COORDINATE = DecimalType(10, 6)
TIMESTAMP = TimestampNTZType()

LOWEST_SCORE, HIGHEST_SCORE = 1, 5


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and the constraints that valid data must satisfy."""

    name: str
    schema: StructType
    primary_key: tuple[str, ...] = ()
    #: Columns outside the primary key that must not be null.
    also_required: tuple[str, ...] = ()
    #: Parent table of each foreign key; the column has the same name in both tables.
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    #: Inclusive bounds of columns with a range check.
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    #: The source system's CSV header for each column, where it differs from the column name.
    source_headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> tuple[str, ...]:
        return self.primary_key + self.also_required

    def column_for(self, header: str) -> str:
        """Map a source CSV header to its column name; other headers are returned unchanged."""
        header_to_column = {
            source_header: column
            for column, source_header in self.source_headers.items()
        }
        return header_to_column.get(header, header)


CUSTOMERS = TableSpec(
    "customers",
    _build_schema(
        customer_id=STRING,
        customer_unique_id=STRING,
        customer_zip_code=STRING,
        customer_city=STRING,
        customer_state=STRING,
    ),
    primary_key=("customer_id",),
    also_required=("customer_unique_id",),
    source_headers={"customer_zip_code": "customer_zip_code_prefix"},
)

SELLERS = TableSpec(
    "sellers",
    _build_schema(
        seller_id=STRING,
        seller_zip_code=STRING,
        seller_city=STRING,
        seller_state=STRING,
    ),
    primary_key=("seller_id",),
    source_headers={"seller_zip_code": "seller_zip_code_prefix"},
)

CATEGORIES = TableSpec(
    "product_categories",
    _build_schema(category_name_portuguese=STRING, category_name_english=STRING),
    primary_key=("category_name_portuguese",),
    source_headers={
        "category_name_portuguese": "product_category_name",
        "category_name_english": "product_category_name_english",
    },
)

PRODUCTS = TableSpec(
    "products",
    _build_schema(
        product_id=STRING,
        product_category_name=STRING,
        product_name_length=INTEGER,
        product_description_length=INTEGER,
        product_photos_qty=INTEGER,
        product_weight_g=AMOUNT,
        product_length_cm=AMOUNT,
        product_height_cm=AMOUNT,
        product_width_cm=AMOUNT,
    ),
    primary_key=("product_id",),
    source_headers={
        "product_name_length": "product_name_lenght",
        "product_description_length": "product_description_lenght",
    },
)

ORDERS = TableSpec(
    "shop_orders",
    _build_schema(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        order_purchase_timestamp=TIMESTAMP,
        order_approved_at=TIMESTAMP,
        order_carrier_delivery_date=TIMESTAMP,
        order_delivered_customer_date=TIMESTAMP,
        order_estimated_delivery_date=DateType(),
    ),
    primary_key=("order_id",),
    foreign_keys={"customer_id": CUSTOMERS.name},
    source_headers={"order_carrier_delivery_date": "order_delivered_carrier_date"},
)

ITEMS = TableSpec(
    "order_items",
    _build_schema(
        order_id=STRING,
        order_item_id=INTEGER,
        product_id=STRING,
        seller_id=STRING,
        shipping_limit_date=TIMESTAMP,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    primary_key=("order_id", "order_item_id"),
    foreign_keys={
        "order_id": ORDERS.name,
        "product_id": PRODUCTS.name,
        "seller_id": SELLERS.name,
    },
)

PAYMENTS = TableSpec(
    "order_payments",
    _build_schema(
        order_id=STRING,
        payment_sequential=INTEGER,
        payment_type=STRING,
        payment_installments=INTEGER,
        payment_value=AMOUNT,
    ),
    primary_key=("order_id", "payment_sequential"),
    foreign_keys={"order_id": ORDERS.name},
)

REVIEWS = TableSpec(
    "order_reviews",
    _build_schema(
        review_id=STRING,
        order_id=STRING,
        review_score=ShortType(),
        review_comment_title=STRING,
        review_comment_message=STRING,
        review_creation_date=TIMESTAMP,
        review_answer_timestamp=TIMESTAMP,
    ),
    primary_key=("review_id", "order_id"),
    foreign_keys={"order_id": ORDERS.name},
    ranges={"review_score": (LOWEST_SCORE, HIGHEST_SCORE)},
)

GEOLOCATION = TableSpec(
    "geolocation",
    _build_schema(
        geolocation_zip_code=STRING,
        geolocation_lat=COORDINATE,
        geolocation_lng=COORDINATE,
        geolocation_city=STRING,
        geolocation_state=STRING,
    ),
    source_headers={"geolocation_zip_code": "geolocation_zip_code_prefix"},
)

#: The nine source tables by name, parents before their children.
SOURCE_TABLES = {
    spec.name: spec
    for spec in (
        CUSTOMERS,
        SELLERS,
        CATEGORIES,
        PRODUCTS,
        ORDERS,
        ITEMS,
        PAYMENTS,
        REVIEWS,
        GEOLOCATION,
    )
}

#: The change data capture (CDC) feed: each row is the full state of an order after a change.
ORDER_UPDATES = TableSpec(
    "order_updates",
    _build_schema(
        update_id=LongType(),
        **{column.name: column.dataType for column in ORDERS.schema},
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    primary_key=("update_id",),
    also_required=("order_id", "changed_at", "received_at"),
)

#: CSV input split into records but not yet parsed; record 0 of a file is its header.
CSV_RECORDS = TableSpec(
    "csv_records",
    _build_schema(
        record_id=LongType(),
        source_table=STRING,
        file_name=STRING,
        record_no=INTEGER,
        record_text=STRING,
    ),
    primary_key=("record_id",),
)

#: The full text of CSV files, split at arbitrary offsets; ``block_id`` increases within a file.
CSV_BLOCKS = TableSpec(
    "csv_blocks",
    _build_schema(
        block_id=LongType(), source_table=STRING, file_name=STRING, block_text=STRING
    ),
    primary_key=("block_id",),
)
