"""Identity resolution: grouping accounts that belong to the same person."""

from pyspark.sql import DataFrame

from shoplake.functions.expressions import derive_columns, summarize
from shoplake.operators.components import connected_components
from shoplake.operators.joins import join_skewed


def resolve_identities(customers: DataFrame, customer_ltv: DataFrame) -> DataFrame:
    """Assign one person_id to accounts linked transitively by shared emails or phone numbers.

    person_id is the group's smallest customer_id; accounts and person_spend are group totals.
    """
    components = connected_components(_build_contact_edges(customers)).toDF(
        "customer_id", "component"
    )
    accounts = derive_columns(
        customer_ltv.select("customer_id", "total_spend").join(
            components, "customer_id", "left"
        ),
        component="coalesce(component, customer_id)",
    )
    person_totals = summarize(
        accounts,
        "component",
        person_id="min(customer_id)",
        accounts="count(*)",
        person_spend="sum(total_spend)",
    )
    return join_skewed(accounts, person_totals, "component").drop(
        "total_spend", "component"
    )


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Link accounts to the smallest customer_id per shared contact, avoiding all-pairs edges."""
    contacts = customers.selectExpr(
        "customer_id AS a",
        "posexplode(array(email, regexp_replace(phone, '[^0-9]', ''))) AS (kind, contact)",
    ).filter("contact != ''")
    contact_groups = summarize(
        contacts, "contact", "kind", b="min(a)", holders="count(*)"
    )
    shared_contacts = contact_groups.filter("holders > 1")
    return join_skewed(contacts, shared_contacts, ["contact", "kind"], "inner").select(
        "a", "b"
    )
