"""SCD Type 2 history of customer city and segment, attributes that a full refresh overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.versions import versions
from tillhouse.plans import cleaning
from tillhouse.schemas import ROW_NO, UPDATE_NO, UPDATED_AT


def customer_history(raw_customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per customer and validity period of the normalized city and segment.

    The customer's first row in the export is the initial version, with a null ``valid_from``. Of updates that share a
    timestamp, only the last is kept. An update that changes neither attribute does not create a version.
    """
    records = raw_customers.unionByName(updates, allowMissingColumns=True).filter(
        "customer_id IS NOT NULL"
    )
    records = dedup_keep_first(
        records, ["customer_id", UPDATED_AT], [ROW_NO, F.desc(UPDATE_NO)]
    )
    return versions(
        cleaning.normalize_customers(records),
        "customer_id",
        UPDATED_AT,
        ["city", "segment"],
    )
