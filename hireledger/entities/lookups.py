"""Lookup tables: fee tiers and billing terms."""

from hireledger.entities.spec import FLAG, ID, MONEY, UTC_TIME, Entity, Field

# CRM fee tier fields in extract order, with their formats and warehouse column names.
FEE_TIERS = Entity(
    "fee_tiers",
    (
        Field("id", ID, to="feetier_id"),
        Field("name", to="feetier_name"),
        Field("tier__c", to="feetier_tier"),
        Field("quick_name__c", to="feetier_quickname"),
        Field("active__c", FLAG, to="feetier_active"),
        Field("fee_basis__c", to="feetier_fee_basis"),
        Field("fee_amount__c", MONEY, to="feetier_fee_amount"),
    ),
    dated=False,
)

# CRM billing term fields in extract order, with their formats and warehouse column names.
BILLING_TERMS = Entity(
    "billing_terms",
    (
        Field("id", ID, to="billing_term_id"),
        Field("name", to="billing_term_name"),
        Field("createddate", UTC_TIME, to="billing_term_created_date"),
        Field("active__c", FLAG, to="billing_term_active"),
    ),
    dated=False,
)
