"""Generate dirty copies of the input tables with extra nulls, duplicates and hot keys covering a third of the rows."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tallyforge.sources.tables import DEDUP_KEYS

NON_NULL_COLUMNS = {
    "assistant_requests": {"request_id", "app", "ts", "user_id"},
    "bank_customers": {"customer_id"},
    "card_payments": {"payment_id", "batch_no"},
    "embeddings": {"vec_id"},
    "employees": {"emp_no"},
    "messages": {"message_id", "user_id", "channel", "body"},
    "paper_hits": {"hit_id", "paper_id"},
    "patients": {"patient_id"},
    "ratings": set(),
    "site_readings": {"reading_id", "site_id"},
    "source_files": {"file_path", "modified_at", "body"},
    "staff_history": {"emp_no", "kind", "from_date"},
    "store_weeks": {"record_id"},
    "subscribers": {"customer_id"},
}
SKEWED_COLUMNS = {
    "assistant_requests": {"user_id", "task_id", "product_id"},
    "card_payments": {"customer_id", "amount"},
    "employees": {"reports_to"},
    "messages": {"user_id"},
    "paper_hits": {"topic"},
    "ratings": {"user_id", "product_id"},
    "site_readings": {"site_id"},
    "staff_history": {"emp_no", "dept_no"},
    "store_weeks": {"store_id", "sku_id"},
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, injecting skew, nulls and duplicate rows."""
    rng = np.random.default_rng(7)
    for table_name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        if table_name in DEDUP_KEYS:
            table = table.take(
                np.sort(
                    np.unique(
                        table[DEDUP_KEYS[table_name]].to_numpy(), return_index=True
                    )[1]
                )
            )
        columns = {}
        for column in table.column_names:
            values = table[column].combine_chunks()
            if column in SKEWED_COLUMNS.get(table_name, ()):
                values = pc.if_else(
                    rng.random(len(values)) < 1 / 3, values.drop_null()[0], values
                )
            if column not in non_null_columns:
                values = values.take(
                    pa.array(
                        np.arange(len(values)), mask=rng.random(len(values)) < 0.04
                    )
                )
            columns[column] = values
        table = pa.table(columns)
        if table_name in DEDUP_KEYS or table_name in ("ratings", "staff_history"):
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.1)]
            )
        pq.write_table(table, target_dir / f"{table_name}.parquet")
