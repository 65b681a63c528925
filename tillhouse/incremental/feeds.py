"""Update the stored star schema and its reports from the change feeds, without reading the raw exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.incremental import facts, upserts
from tillhouse.jobs import stages
from tillhouse.sources.warehouse import DIM_CUSTOMERS, FACT_ORDERS


def apply_feeds(
    outputs: stages.Outputs,
    order_batches: Sequence[DataFrame] = (),
    customer_batches: Sequence[DataFrame] = (),
) -> None:
    """Apply batches of order and customer updates to the warehouse, then overwrite the ten reports.

    Each step applies only updates newer than the stored rows, so batches can be replayed or arrive out of order, and an
    interrupted call can be retried. Heavily updated tables are compacted so that downstream steps, including the ten
    concurrent reports, do not each have to merge row versions on read.
    """
    warehouse = outputs.warehouse

    def compact_if_needed(table_name: str) -> None:
        if (table := warehouse.table(table_name)).needs_compaction():
            table.compact()

    for batch in customer_batches:
        upserts.upsert_customers(warehouse.table(DIM_CUSTOMERS), batch)
    compact_if_needed(DIM_CUSTOMERS)
    if customer_batches:
        facts.restate_fact_segments(warehouse)
    for batch in order_batches:
        facts.upsert_fact_orders(warehouse, batch)
    compact_if_needed(FACT_ORDERS)
    stages.require_success(stages.run_reports(warehouse, outputs.reports_dir))
