"""Fields of the JSON documents stored in the ledger: debit payloads, pot metadata and partner batches.

Documents are parsed with declared schemas whose scalars are strings, then cast. Validity is
checked separately: a document is valid when it parses as a JSON object at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermend import schemas
from ledgermend.functions.money import to_long, to_money_number

_ANY_OBJECT = T.MapType(T.StringType(), T.StringType())


def is_json_object(text: Column) -> Column:
    """True when the text parses as one JSON object; False for invalid or cut-off text and NULL input."""
    parsed = F.from_json(text, _ANY_OBJECT, {"mode": "PERMISSIVE"})
    return F.coalesce(text.isNotNull() & parsed.isNotNull(), F.lit(False))


def parse_debit_payload(text: Column) -> Column:
    return F.from_json(text, schemas.DEBIT_PAYLOAD)


def parse_meta_data(text: Column) -> Column:
    return F.from_json(text, schemas.META_DATA)


def parse_partner_batch(text: Column) -> Column:
    return F.from_json(text, schemas.PARTNER_BATCH)


def debit_amounts(payload_text: Column) -> tuple[Column, Column, Column, Column]:
    """(payload_valid, payload_hand_id, pot_after_rake, splash_drop_amount) of a stored debit request."""
    valid = is_json_object(payload_text)
    p = parse_debit_payload(payload_text)
    hand = F.when(valid, to_long(p["handID"]))
    pot = F.when(valid, to_money_number(p["evChopDebitAmount"]["potAfterRake"]))
    splash = F.when(valid, to_money_number(p["evChopDebitAmount"]["splashDropAmount"]))
    return valid, hand, pot, splash
