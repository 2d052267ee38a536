"""Refresh a warehouse's derived objects. Facts and dimensions are never rewritten."""

from chargelens.operators import peers
from chargelens.quality.census import PeerGroupStats, compute_peer_group_stats
from chargelens.schema import BENCHMARKS, FACTS, PROVIDERS, TABLE_SCHEMAS
from chargelens.warehouse.snapshot import Snapshot
from chargelens.warehouse.store import Warehouse
from chargelens.warehouse.views import STANDARD_VIEWS, register_views, with_views


def refresh_benchmarks(warehouse: Warehouse) -> Snapshot:
    """Rebuild the benchmarks from the facts, grouped by provider specialty."""
    base = warehouse.snapshot()
    benchmarks = peers.build_star_benchmark_table(base[FACTS], base[PROVIDERS])
    return warehouse.publish(
        base, {BENCHMARKS: warehouse.write_table(BENCHMARKS, benchmarks)}
    )


def initialize_warehouse(warehouse: Warehouse, *, for_checks: bool = False) -> Snapshot:
    """Create missing tables as empty, rebuild the benchmarks and store the standard views in one commit.

    Set ``for_checks`` when health checks will follow. The benchmarks then come from the `get_census`
    statistics that the checks also need, so facts are joined to providers only once.
    """
    base = warehouse.snapshot()
    if for_checks and FACTS in base and PROVIDERS in base:
        benchmarks = get_census(base).benchmarks()
    else:
        benchmarks = peers.benchmarks_from_star(
            base.table_or_empty(FACTS), base.table_or_empty(PROVIDERS)
        )
    missing_tables = {
        name: base.table_or_empty(name) for name in TABLE_SCHEMAS if name not in base
    }
    paths = warehouse.write_tables(
        missing_tables | {BENCHMARKS: peers.to_benchmark_table(benchmarks)}
    )
    return warehouse.publish(with_views(base, STANDARD_VIEWS), paths)


def reconcile(warehouse: Warehouse) -> Snapshot:
    """Run `initialize_warehouse`, then register the tables and views for SQL. Safe to rerun."""
    snapshot = initialize_warehouse(warehouse)
    register_views(snapshot)
    return snapshot


def get_census(snapshot: Snapshot) -> PeerGroupStats:
    """Return peer group statistics for the snapshot's facts, computed once and cached."""
    return snapshot.derived(_compute_census, FACTS, PROVIDERS)


def _compute_census(snapshot: Snapshot) -> PeerGroupStats:
    return compute_peer_group_stats(snapshot[FACTS], snapshot[PROVIDERS])
