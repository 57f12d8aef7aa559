"""Reference SQL (DuckDB) for the final state of each streaming job, used by the tests."""

_LOG = """log AS (SELECT * FROM txn_log
               QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1)"""


def _unmatched(bound: str) -> str:
    return f"""
WITH {_LOG},
d AS (SELECT transaction_id, min(created_date) AS debit_at,
             arg_min(hand_id, evchop_id) AS hand_id, arg_min(transaction_amount, evchop_id) AS debit_amount
      FROM log WHERE transaction_type_id = 176 AND is_processed <> 0 AND transaction_id IS NOT NULL
      GROUP BY transaction_id),
c AS (SELECT transaction_id, created_date FROM log WHERE transaction_type_id IN (175, 213))
SELECT d.transaction_id, d.hand_id, d.debit_at, d.debit_amount,
       EXISTS (SELECT 1 FROM c WHERE c.transaction_id = d.transaction_id) AS closed_later
FROM d
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.transaction_id = d.transaction_id
                  AND c.created_date BETWEEN d.debit_at AND d.debit_at + INTERVAL {bound})
"""


OPEN_DEBIT_STREAM_SQL = f"""
SELECT transaction_id, hand_id, debit_at, debit_amount FROM ({_unmatched("24 HOURS")})
"""

STREAM_UNCLOSED_ALERTS_SQL = f"""
SELECT transaction_id, debit_at, debit_at + INTERVAL 10 MINUTES AS alert_at, closed_later
FROM ({_unmatched("10 MINUTES")})
"""

STREAM_LOG_CURRENT_STATE_SQL = f"""
WITH {_LOG}
SELECT evchop_id, transaction_id, transaction_type_id, is_processed, transaction_amount, created_date, last_updated_date
FROM log
"""

STREAM_POOL_TOTALS_HOURLY_SQL = """
SELECT date_trunc('hour', created_date) AS hour, type, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(*) AS entries
FROM pool_ledger GROUP BY 1, 2
"""

TXN_LOG_UPSERT_SQL = f"""
WITH {_LOG}
SELECT * FROM log
"""
