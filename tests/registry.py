"""Discovery of query entry points and their reference SQL inside the library."""

from __future__ import annotations

import importlib

MODULES = [
    "ledgerline.plans.regional",
    "ledgerline.plans.profiling",
    "ledgerline.plans.ingest",
    "ledgerline.plans.warehouse.star",
    "ledgerline.plans.warehouse.vault",
    "ledgerline.plans.warehouse.analytics",
    "ledgerline.plans.warehouse.audit",
    "ledgerline.plans.warehouse.incremental",
    "ledgerline.plans.warehouse.fine_model",
    "ledgerline.plans.warehouse.value",
    "ledgerline.plans.warehouse.usage",
    "ledgerline.plans.warehouse.reconcile",
    "ledgerline.plans.warehouse.beliefs",
    "ledgerline.plans.warehouse.erasure",
    "ledgerline.plans.warehouse.exports",
    "ledgerline.plans.warehouse.fleet",
    "ledgerline.plans.warehouse.lifetimes",
    "ledgerline.plans.price_levels",
    "ledgerline.streaming.aggregates",
    "ledgerline.streaming.alarms",
    "ledgerline.streaming.upserts",
    "ledgerline.streaming.windows",
]

# Modules whose entry points return plans to inspect; loads that write whole warehouses and
# the iterative graph job are left out.
PURE = {
    "ledgerline.plans.regional",
    "ledgerline.plans.profiling",
    "ledgerline.plans.warehouse.star",
    "ledgerline.plans.warehouse.vault",
    "ledgerline.plans.warehouse.analytics",
    "ledgerline.plans.warehouse.usage",
}
EAGER = {"run_star_load_batch", "run_rental_pickup_return", "run_vault_load_batch", "run_vault_to_star", "run_crosswalk_components"}


def entry_points():
    """``(query_name, function, sql_or_None, module_name)`` for every ``run_*`` function."""
    found = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.startswith("run_"):
                query = attr[4:]
                sql = getattr(module, f"{query.upper()}_SQL", None)
                found.append((query, getattr(module, attr), sql, name))
    return found


def with_sql():
    return [(q, f, s) for q, f, s, _ in entry_points() if s]


def lazy_plans():
    return [(q, f) for q, f, _, m in entry_points() if m in PURE and f.__name__ not in EAGER]
