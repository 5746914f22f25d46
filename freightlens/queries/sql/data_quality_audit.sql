-- The one-row checks side by side.
SELECT *
FROM {order_null_profile}
POSITIONAL JOIN {order_date_coverage}
POSITIONAL JOIN {impossible_deliveries}
POSITIONAL JOIN {impossible_carrier_timing}
POSITIONAL JOIN {product_null_profile}
POSITIONAL JOIN {orphaned_items}
POSITIONAL JOIN {items_missing_product}
POSITIONAL JOIN {items_missing_seller}
POSITIONAL JOIN {price_sanity}
