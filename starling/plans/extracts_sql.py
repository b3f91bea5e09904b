"""Reference SQL (DuckDB dialect) for the per-file profile of the raw sales table."""

from __future__ import annotations

from starling.model import RAW_NAMES

_COLS = ", ".join(RAW_NAMES)

EXTRACT_FILE_PROFILE_SQL = (
    f"WITH files AS (SELECT src_file, loaded_at, dense_rank() OVER (ORDER BY loaded_at, src_file) AS file_order "
    f"FROM (SELECT DISTINCT src_file, loaded_at FROM pet_sales_raw)), "
    f"pf AS (SELECT {_COLS}, src_file, loaded_at, count(*) AS n FROM pet_sales_raw GROUP BY ALL), "
    f"m AS (SELECT pf.src_file, pf.loaded_at, pf.n, pf.sale_date IS NULL AS no_date, files.file_order, "
    f"min(files.file_order) OVER (PARTITION BY {', '.join('pf.' + c for c in RAW_NAMES)}) AS first_order "
    f"FROM pf JOIN files USING (src_file, loaded_at)) "
    "SELECT src_file, loaded_at, CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, "
    "CAST(coalesce(sum(n) FILTER (WHERE file_order > first_order), 0) AS BIGINT) AS resent_rows, "
    "CAST(coalesce(sum(n) FILTER (WHERE no_date), 0) AS BIGINT) AS null_sale_date_rows FROM m GROUP BY src_file, loaded_at"
)
