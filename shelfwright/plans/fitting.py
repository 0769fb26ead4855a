"""Write a copy of the catalog that complies with downstream consumers' field limits."""

from pyspark.sql import DataFrame

from shelfwright.functions.limits import LIMIT_RULES, enforce_field_limits
from shelfwright.functions.rules import matching_rule_names
from shelfwright.operators.catalog import conform_to_schema, deduplicate_catalog
from shelfwright.schema import CATALOG_FIELDS
from shelfwright.sources.scratch import checkpoint
from shelfwright.sources.store import Store, Version

FITTED_TABLE = "fitted"
BROKEN_RULES_TABLE = "broken_rules"


def truncate_to_limits(catalog: DataFrame, store: Store) -> Version:
    """Write all products, truncated to the field limits, to ``fitted`` and any violated ``rules`` to ``broken_rules``."""
    base_version = store.latest()
    products = deduplicate_catalog(catalog, *CATALOG_FIELDS).withColumn(
        "rules", matching_rule_names(LIMIT_RULES)
    )
    truncated = checkpoint(products.withColumns(enforce_field_limits()))
    violations = truncated.where("size(rules) > 0").select("id", "rules")
    return store.commit(
        base_version.successor(
            store.write_all(
                {
                    FITTED_TABLE: conform_to_schema(truncated),
                    BROKEN_RULES_TABLE: violations,
                }
            ),
            job="fit",
        )
    )
