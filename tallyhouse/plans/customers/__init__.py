"""Customer master data jobs: upserts, SCD Type 2 history and cascading deletes."""

from tallyhouse.plans.customers.erasure import user_delete_cascade
from tallyhouse.plans.customers.master import user_history_scd2, users_dedup_upsert

__all__ = ["user_delete_cascade", "user_history_scd2", "users_dedup_upsert"]
