"""Reference SQL of the ingestion summaries and the upsert, for DuckDB."""

from creditlake.sources import schemas as S


def _columns(topic: str) -> str:
    return "[" + ", ".join(f"'{f.name}'" for f in S.raw_schema(topic).fields) + "]"


TABLE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {_columns(t)} AS column_names FROM {t}"
    for t in S.RAW_TABLES)

PARTITION_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, year, month, count(*) AS rows, max(\"timestamp\") AS latest_ts "
    f"FROM {t} GROUP BY year, month" for t in S.RAW_TABLES)

UPSERT_REPAYMENT_CORRECTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC) AS rn
  FROM repayments) WHERE rn = 1
"""

INGEST_SQL = {
    "table_stats": TABLE_STATS_SQL,
    "partition_counts": PARTITION_COUNTS_SQL,
    "upsert_repayment_corrections": UPSERT_REPAYMENT_CORRECTIONS_SQL,
}
