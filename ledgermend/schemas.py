"""Declared schemas of the ledger tables and of the JSON documents stored inside them.

Money is ``decimal(18,2)`` and time is ``timestamp_ntz`` throughout; inputs are read with these
schemas rather than inferred ones, so a drifting file fails at the boundary instead of downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
CHANCE = T.DecimalType(5, 2)
NTZ = T.TimestampNTZType()


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


TXN_LOG = _fields(
    ("evchop_id", T.LongType()),
    ("game_type", T.StringType()),
    ("tournament_type", T.StringType()),
    ("big_blind", MONEY),
    ("hand_id", T.LongType()),
    ("table_id", T.LongType()),
    ("no_of_users", T.LongType()),
    ("transaction_amount", MONEY),
    ("transaction_id", T.StringType()),
    ("transaction_type_id", T.IntegerType()),
    ("transaction_status_id", T.IntegerType()),
    ("is_processed", T.IntegerType()),
    ("payload", T.StringType()),
    ("meta_data", T.StringType()),
    ("created_date", NTZ),
    ("last_updated_date", NTZ),
)

TXN_LOG_COLUMNS = [f.name for f in TXN_LOG.fields]

TXN_HISTORY = _fields(
    ("evchop_transaction_id", T.LongType()),
    ("game_type", T.StringType()),
    ("tournament_type", T.StringType()),
    ("big_blind", MONEY),
    ("hand_id", T.LongType()),
    ("table_id", T.LongType()),
    ("no_of_users", T.LongType()),
    ("transaction_amount", MONEY),
    ("transaction_id", T.StringType()),
    ("transaction_type_id", T.IntegerType()),
    ("transaction_status_id", T.IntegerType()),
    ("created_date", NTZ),
    ("last_updated_date", NTZ),
)

TXN_HISTORY_COLUMNS = [f.name for f in TXN_HISTORY.fields]

HAND_RESULTS = _fields(
    ("game_id", T.LongType()),
    ("evchop_profit_loss", MONEY),
    ("evchop_fee", MONEY),
    ("started", NTZ),
)

HAND_USERS = _fields(
    ("game_id", T.LongType()),
    ("table_id", T.LongType()),
    ("user_id", T.LongType()),
    ("evchop_fee", MONEY),
    ("started", NTZ),
)

POOL_LEDGER = _fields(
    ("pool_entry_id", T.LongType()),
    ("transaction_id", T.StringType()),
    ("type", T.StringType()),
    ("mini_game_type", T.StringType()),
    ("game_type", T.StringType()),
    ("big_blind", MONEY),
    ("amount", MONEY),
    ("created_date", NTZ),
)

WALLET_ENTRIES = _fields(
    ("entry_id", T.LongType()),
    ("user_id", T.LongType()),
    ("partner_id", T.LongType()),
    ("coin_type", T.StringType()),
    ("balance_type", T.StringType()),
    ("amount", MONEY),
    ("transaction_id", T.StringType()),
    ("created_date", NTZ),
)

# Credits booked for partner splash batches; the players' own stakes and wins are in WALLET_ENTRIES.
SPLASH_WALLET_ENTRIES = T.StructType(
    [*WALLET_ENTRIES.fields[:-1], T.StructField("internal_reference_number", T.StringType()), WALLET_ENTRIES.fields[-1]]
)

EXPORT_FILES = _fields(
    ("file_id", T.LongType()),
    ("file_name", T.StringType()),
    ("kind", T.StringType()),
    ("exported_at", NTZ),
    ("body", T.StringType()),
)

ENUM_CODES = _fields(
    ("enum_name", T.StringType()),
    ("code", T.IntegerType()),
    ("name", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "txn_log": TXN_LOG,
    "txn_history": TXN_HISTORY,
    "hand_results": HAND_RESULTS,
    "hand_users": HAND_USERS,
    "pool_ledger": POOL_LEDGER,
    "wallet_entries": WALLET_ENTRIES,
    "splash_wallet_entries": SPLASH_WALLET_ENTRIES,
    "export_files": EXPORT_FILES,
    "enum_codes": ENUM_CODES,
}

# --- JSON documents held in text columns -------------------------------------------------
# Scalars are read as strings and cast afterwards: ids are quoted in some documents and bare
# in others, and a typed read turns a quoted number into NULL without a trace.

META_DATA = T.StructType(
    [
        T.StructField("rake", T.StringType()),
        T.StructField("totalPotAmount", T.StringType()),
        T.StructField("totalPotAfterRake", T.StringType()),
        T.StructField("splashDropAmount", T.StringType()),
        T.StructField(
            "potDetails",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("potId", T.StringType()),
                        T.StructField("potAmount", T.StringType()),
                        T.StructField(
                            "playerDetails",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("playerId", T.StringType()),
                                        T.StructField("winChance", T.StringType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

DEBIT_PAYLOAD = T.StructType(
    [
        T.StructField("handID", T.StringType()),
        T.StructField("tableID", T.StringType()),
        T.StructField("noOfUser", T.StringType()),
        T.StructField("transactionID", T.StringType()),
        T.StructField("transactionType", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("miniGameType", T.StringType()),
        T.StructField("tournamentType", T.StringType()),
        T.StructField("bigBlind", T.StringType()),
        T.StructField("transactionAmount", T.StringType()),
        T.StructField(
            "evChopDebitAmount",
            T.StructType(
                [
                    T.StructField("potAfterRake", T.StringType()),
                    T.StructField("splashDropAmount", T.StringType()),
                ]
            ),
        ),
        T.StructField("evChopDebitMetaData", T.StringType()),
    ]
)

PARTNER_CREDIT = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("partnerId", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("internalReferenceNumber", T.StringType()),
        T.StructField("coinType", T.StringType()),
        T.StructField("balanceType", T.StringType()),
    ]
)

PARTNER_BATCH = T.StructType(
    [
        T.StructField("handId", T.StringType()),
        T.StructField("tableId", T.StringType()),
        T.StructField("transactionId", T.StringType()),
        T.StructField("gameType", T.StringType()),
        T.StructField("miniGameType", T.StringType()),
        T.StructField("splashTransactionType", T.StringType()),
        T.StructField("splashShareableCreditPayload", T.ArrayType(PARTNER_CREDIT)),
    ]
)

# One element of a partner export array; PAYLOAD is kept as text whether it was an object or a string.
PARTNER_ROW = T.StructType(
    [
        T.StructField("TRANSACTION_ID", T.StringType()),
        T.StructField("PAYLOAD", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)
