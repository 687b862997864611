"""The eight CRM entities stored in the warehouse."""

from hireledger.entities.jobs import JOBS
from hireledger.entities.lookups import BILLING_TERMS, FEE_TIERS
from hireledger.entities.parties import COMPANIES, CONTACTS, USERS
from hireledger.entities.placements import PLACEMENTS
from hireledger.entities.spec import Entity, Field
from hireledger.entities.submittals import SUBMITTALS

# Entities stored as SCD Type 2 history; the others are overwritten on each load.
VERSIONED = (JOBS, PLACEMENTS, USERS)
ENTITIES = (*VERSIONED, CONTACTS, COMPANIES, SUBMITTALS, FEE_TIERS, BILLING_TERMS)

__all__ = [
    "BILLING_TERMS",
    "COMPANIES",
    "CONTACTS",
    "ENTITIES",
    "FEE_TIERS",
    "JOBS",
    "PLACEMENTS",
    "SUBMITTALS",
    "USERS",
    "VERSIONED",
    "Entity",
    "Field",
]
