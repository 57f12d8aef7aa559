"""Detection of open debits and of the plain (no-splash) repair candidates.

Terms: a *debit* is a processed type-176 log row; a *closer* is a type 175 (credit) or 213
(reconciliation) row with the same ``transaction_id``; an *open debit* has no closer in the
window; a *marker* is a type-208 history row holding the splash part of a debit (0 = no splash).

Plan shape, at any scale::

    log (latest versions, in window) --agg by transaction_id--> open debits
    history markers (in window, amount 0) --semi join--> open markers
    log in window --semi join by transaction_id--> candidate rows
    hand_users --semi join marker hands--> count by game_id --join results--> hand facts
    candidate rows --join by hand--> plain candidates

Open debits come from ONE aggregate over debit and closer rows together, so the log is scanned
once and shuffled once by ``transaction_id`` (after the version dedup), instead of a scan per
side and an anti join. Transaction ids are per hand, so no id holds more than a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.config import CLOSER_TYPES, DEBIT, SPLASH_MARKER, TimeWindow
from ledgermend.functions.time import in_window, ntz
from ledgermend.operators.versions import distinct_postings, latest_versions
from ledgermend.schemas import TXN_LOG_COLUMNS

# The wide columns of the log. Detection needs neither; they are looked up for the requests that are left.
JSON_COLUMNS = ("payload", "meta_data")


# --- filters ---------------------------------------------------------------------------------


def filter_window(df: DataFrame, window: TimeWindow, column: str = "created_date") -> DataFrame:
    """Rows created in the window, both ends included."""
    return df.where(in_window(column, window))


def is_processed_debit() -> Column:
    """Type 176 with a processed flag that is set and not 0 (a NULL flag does not count)."""
    return (
        (F.col("transaction_type_id") == DEBIT)
        & F.col("is_processed").isNotNull()
        & (F.col("is_processed") != 0)
    )


def is_closer() -> Column:
    """Type 175 or 213, whatever the status or processed flag."""
    return F.col("transaction_type_id").isin(*CLOSER_TYPES)


def filter_debits(log: DataFrame, window: TimeWindow) -> DataFrame:
    return filter_window(log, window).where(is_processed_debit())


def filter_closers(log: DataFrame, window: TimeWindow) -> DataFrame:
    return filter_window(log, window).where(is_closer())


def filter_markers(history: DataFrame, window: TimeWindow, splash: str = "zero") -> DataFrame:
    """Type-208 markers in the window; ``splash='zero'`` keeps amount exactly 0, ``'positive'`` keeps > 0."""
    amount = F.col("transaction_amount")
    cond = amount == F.lit(0) if splash == "zero" else amount > F.lit(0)
    return filter_window(history, window).where((F.col("transaction_type_id") == SPLASH_MARKER) & cond)


def filter_participants(users: DataFrame, window: TimeWindow) -> DataFrame:
    """Participant rows with a known, non-negative fee, started at or after the window start."""
    return users.where(
        F.col("evchop_fee").isNotNull()
        & (F.col("evchop_fee") >= F.lit(0))
        & (F.col("started") >= ntz(window.start))
    )


def filter_hand_results(results: DataFrame, window: TimeWindow) -> DataFrame:
    """Results of hands started strictly after the window start (no upper bound)."""
    return results.where(F.col("started") > ntz(window.start)).select(
        "game_id", "evchop_profit_loss", "evchop_fee"
    )


# --- open debits -----------------------------------------------------------------------------


def open_debit_summary(
    log_current: DataFrame,
    window: TimeWindow,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per open transaction id, from current log rows.

    Columns: transaction_id, hand_id (smallest among its debit rows), debit_rows, first_created,
    debit_amount (amount of the debit row with the smallest evchop_id). ``carry`` adds columns of
    that chosen debit row, prefixed ``chosen_``.

    A closer with a NULL id is ignored (the ``null_aware`` variant reproduces SQL ``NOT IN``).
    """
    debit = is_processed_debit()
    rows = filter_window(log_current, window).where(
        F.col("transaction_id").isNotNull() & (debit | is_closer())
    )
    aggs = [
        F.count(F.when(debit, F.lit(1))).alias("debit_rows"),
        F.max(is_closer().cast("int")).alias("_closed"),
        F.min(F.when(debit, F.col("hand_id"))).alias("hand_id"),
        F.min(F.when(debit, F.col("created_date"))).alias("first_created"),
        F.min_by(F.when(debit, F.col("transaction_amount")), F.when(debit, F.col("evchop_id"))).alias(
            "debit_amount"
        ),
    ]
    if carry:
        chosen = F.min_by(
            F.when(debit, F.struct(*[F.col(c).alias(c) for c in carry])),
            F.when(debit, F.col("evchop_id")),
        )
        aggs.append(chosen.alias("_chosen"))
    out = (
        rows.groupBy("transaction_id")
        .agg(*aggs)
        .where((F.col("debit_rows") > 0) & (F.col("_closed") == 0))
    )
    cols = ["transaction_id", "hand_id", "debit_rows", "first_created", "debit_amount"]
    cols += [F.col("_chosen")[c].alias(f"chosen_{c}") for c in carry]
    return out.select(*cols)


def open_debits(log: DataFrame, window: TimeWindow, null_aware: bool = False) -> DataFrame:
    """Open debits of the raw log (versions are resolved here).

    With ``null_aware=True`` the result is empty as soon as one closer in the window has a NULL
    id, as SQL ``NOT IN`` behaves. The check is a scalar subquery (one number), so nothing is
    broadcast that grows with the data.
    """
    current = latest_versions(log)
    result = open_debit_summary(current, window)
    if null_aware:
        null_closers = (
            filter_window(current, window)
            .where(is_closer() & F.col("transaction_id").isNull())
            .select(F.count(F.lit(1)))
            .scalar()
        )
        result = result.where(null_closers == F.lit(0))
    return result


# --- markers and candidate rows --------------------------------------------------------------


def open_markers(history: DataFrame, open_ids: DataFrame, window: TimeWindow, splash: str = "zero") -> DataFrame:
    """Distinct marker rows in the window whose id is an open debit id (left semi join)."""
    markers = distinct_postings(filter_markers(history, window, splash))
    return markers.join(open_ids.select("transaction_id"), "transaction_id", "left_semi")


def candidate_log_rows(log_current: DataFrame, markers: DataFrame, window: TimeWindow) -> DataFrame:
    """Every current log row in the window whose id carries an open marker, of any type.

    A retried debit gives two rows, and so does any closer-type row sharing the id.
    """
    return filter_window(log_current, window).join(
        markers.select("transaction_id"), "transaction_id", "left_semi"
    )


def restrict_to_hands(df: DataFrame, hands: DataFrame, key: str = "game_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is a hand id in ``hands`` (semi join before any grouping)."""
    return df.join(hands.select(F.col("hand_id").alias(key)), key, "left_semi")


def users_per_hand(users: DataFrame, window: TimeWindow) -> DataFrame:
    """Qualifying participant rows per hand (rows, not distinct players; zero fees count)."""
    return filter_participants(users, window).groupBy("game_id").agg(F.count(F.lit(1)).alias("no_of_user"))


def hand_facts(users: DataFrame, results: DataFrame, markers: DataFrame, window: TimeWindow) -> DataFrame:
    """Participant count, profit/loss and fee of the markers' hands.

    Counts use ``started >= start`` and results ``started > start``; a hand started exactly at
    the window start passes one and fails the other, so it is absent.
    """
    hands = markers.select("hand_id").where(F.col("hand_id").isNotNull()).distinct()
    counts = users_per_hand(restrict_to_hands(users, hands), window)
    res = filter_hand_results(restrict_to_hands(results, hands), window)
    return counts.join(res, "game_id", "inner").select(
        "game_id", "no_of_user", "evchop_profit_loss", "evchop_fee"
    )


def remaining_pot(amount: Column, profit_loss: Column) -> Column:
    """Debited pot plus signed profit/loss; no floor, fee not deducted; NULL if either is NULL."""
    return (amount + profit_loss).cast("decimal(18,2)")


class Detection:
    """The shared intermediate frames of one detection run over the raw tables."""

    def __init__(
        self,
        log: DataFrame,
        history: DataFrame,
        users: DataFrame,
        results: DataFrame,
        window: TimeWindow,
        current: bool = False,
        slice_path: str | None = None,
    ):
        """``current=True`` means ``log`` already holds one row per request id.

        ``slice_path``, when given, is where the current log rows of the window are written once
        without their JSON, so every branch of the run (open debits, markers, candidate rows) reads that slice instead
        of resolving versions over the whole log again.
        """
        self.window = window
        self._stored = log
        self.log = log if current else latest_versions(log)
        self.history = history
        self.users = users
        self.results = results
        self._slice_path = slice_path
        self._slice: DataFrame | None = None

    @property
    def log_window(self) -> DataFrame:
        """Current log rows created in the window (written once if a slice path was given)."""
        if self._slice is None:
            rows = filter_window(self.log, self.window)
            if self._slice_path:
                rows = rows.drop(*JSON_COLUMNS)
                rows.write.mode("overwrite").parquet(self._slice_path)
                rows = rows.sparkSession.read.schema(rows.schema).parquet(self._slice_path)
            self._slice = rows
        return self._slice

    def open_debits(self, carry: tuple[str, ...] = ()) -> DataFrame:
        return open_debit_summary(self.log_window, self.window, carry)

    def open_markers(self) -> DataFrame:
        return open_markers(self.history, self.open_debits(), self.window, "zero")

    def candidate_log_rows(self) -> DataFrame:
        return candidate_log_rows(self.log_window, self.open_markers(), self.window)

    def hand_facts(self) -> DataFrame:
        return hand_facts(self.users, self.results, self.open_markers(), self.window)

    def with_json(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        """``rows``, each a request of the window, with the payload and metadata stored with it.

        Rows equal in request id and update time are copies, so these two find the version in the log, also
        where one of them is null.
        """
        keys = [f"{prefix}evchop_id", f"{prefix}last_updated_date"]
        stored = filter_window(self._stored, self.window).select(
            F.col("evchop_id").alias("_stored_id"),
            F.col("last_updated_date").alias("_stored_date"),
            *[F.col(c).alias(f"{prefix}{c}") for c in JSON_COLUMNS],
        )
        same = F.col(keys[0]).eqNullSafe(F.col("_stored_id")) & F.col(keys[1]).eqNullSafe(F.col("_stored_date"))
        return rows.join(stored, same).drop("_stored_id", "_stored_date").dropDuplicates(keys)

    def plain_candidates(self) -> DataFrame:
        rows = self.with_json(self.owed_rows())
        return rows.select(*TXN_LOG_COLUMNS, *[c for c in rows.columns if c not in TXN_LOG_COLUMNS])

    def owed_rows(self) -> DataFrame:
        """The plain candidates without their JSON, which credits do not need."""
        columns = [c for c in TXN_LOG_COLUMNS if c not in JSON_COLUMNS]
        rows = self.candidate_log_rows().select(*columns)
        facts = self.hand_facts().withColumnRenamed("evchop_fee", "hand_fee")
        joined = rows.join(facts, rows["hand_id"] == facts["game_id"], "inner")
        return joined.select(
            *[rows[c] for c in columns],
            facts["no_of_user"],
            facts["evchop_profit_loss"],
            facts["hand_fee"].alias("evchop_fee"),
            remaining_pot(rows["transaction_amount"], facts["evchop_profit_loss"]).alias(
                "remaining_pot_after_rake"
            ),
        )


def plain_candidates(log, history, users, results, window: TimeWindow) -> DataFrame:
    """Flagship detection: log rows of unsplashed open debits with their hand facts and remaining pot."""
    return Detection(log, history, users, results, window).plain_candidates()


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement -----------

LATEST_LOG_SQL = """
SELECT * FROM txn_log
QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1
"""

OPEN_DEBITS_SQL = f"""
WITH log AS ({LATEST_LOG_SQL}),
w AS (SELECT * FROM log WHERE created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-27 20:00:00'),
debits AS (SELECT * FROM w WHERE transaction_type_id = 176 AND is_processed <> 0 AND transaction_id IS NOT NULL)
SELECT transaction_id, min(hand_id) AS hand_id, count(*) AS debit_rows,
       min(created_date) AS first_created, arg_min(transaction_amount, evchop_id) AS debit_amount
FROM debits
WHERE transaction_id NOT IN (SELECT transaction_id FROM w WHERE transaction_type_id IN (175, 213)
                             AND transaction_id IS NOT NULL)
GROUP BY transaction_id
"""

OPEN_DEBITS_NULL_AWARE_SQL = f"""
WITH log AS ({LATEST_LOG_SQL}),
w AS (SELECT * FROM log WHERE created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-27 20:00:00'),
debits AS (SELECT * FROM w WHERE transaction_type_id = 176 AND is_processed <> 0 AND transaction_id IS NOT NULL)
SELECT transaction_id, min(hand_id) AS hand_id, count(*) AS debit_rows,
       min(created_date) AS first_created, arg_min(transaction_amount, evchop_id) AS debit_amount
FROM debits
WHERE transaction_id NOT IN (SELECT transaction_id FROM w WHERE transaction_type_id IN (175, 213))
GROUP BY transaction_id
"""

OPEN_IDS_CTE = f"""
log AS ({LATEST_LOG_SQL}),
w AS (SELECT * FROM log WHERE created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-27 20:00:00'),
open_ids AS (
  SELECT DISTINCT transaction_id FROM w
  WHERE transaction_type_id = 176 AND is_processed <> 0 AND transaction_id IS NOT NULL
    AND transaction_id NOT IN (SELECT transaction_id FROM w WHERE transaction_type_id IN (175, 213)
                               AND transaction_id IS NOT NULL)),
hist AS (SELECT DISTINCT * FROM txn_history),
markers AS (
  SELECT * FROM hist
  WHERE created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-27 20:00:00'
    AND transaction_type_id = 208 AND transaction_amount = 0
    AND transaction_id IN (SELECT transaction_id FROM open_ids))
"""

OPEN_MARKERS_SQL = f"""
WITH {OPEN_IDS_CTE}
SELECT evchop_transaction_id, transaction_id, hand_id, table_id, created_date FROM markers
"""

CANDIDATE_LOG_ROWS_SQL = f"""
WITH {OPEN_IDS_CTE}
SELECT evchop_id, transaction_id, hand_id, table_id, transaction_type_id, transaction_amount, created_date
FROM w WHERE transaction_id IN (SELECT transaction_id FROM markers)
"""

USERS_PER_HAND_SQL = """
SELECT game_id, count(*) AS no_of_user FROM hand_users
WHERE evchop_fee >= 0 AND started >= TIMESTAMP '2025-05-22 06:00:00'
GROUP BY game_id
"""

HAND_FACTS_CTE = f"""
{OPEN_IDS_CTE},
counts AS (
  SELECT game_id, count(*) AS no_of_user FROM hand_users
  WHERE game_id IN (SELECT hand_id FROM markers)
    AND evchop_fee >= 0 AND started >= TIMESTAMP '2025-05-22 06:00:00'
  GROUP BY game_id),
res AS (
  SELECT game_id, evchop_profit_loss, evchop_fee FROM hand_results
  WHERE game_id IN (SELECT hand_id FROM markers) AND started > TIMESTAMP '2025-05-22 06:00:00'),
facts AS (SELECT c.game_id, c.no_of_user, r.evchop_profit_loss, r.evchop_fee
          FROM counts c JOIN res r ON c.game_id = r.game_id)
"""

HAND_FACTS_SQL = f"""
WITH {HAND_FACTS_CTE}
SELECT * FROM facts
"""

PLAIN_CANDIDATES_SQL = f"""
WITH {HAND_FACTS_CTE},
q1 AS (SELECT * FROM w WHERE transaction_id IN (SELECT transaction_id FROM markers))
SELECT q1.*, f.no_of_user, f.evchop_profit_loss, f.evchop_fee,
       CAST(q1.transaction_amount + f.evchop_profit_loss AS DECIMAL(18,2)) AS remaining_pot_after_rake
FROM q1 JOIN facts f ON q1.hand_id = f.game_id
"""
