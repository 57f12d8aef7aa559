"""Raw export files (one row per file, whole text in ``body``) turned into typed rows.

A file's body is only cut into raw elements or lines where it is read. These are then dealt out over
all tasks in blocks, and parsed and typed there, so one long export keeps no single task busy. Everything
is done with built-in functions.

* JSON exports are one array per file. Elements are first taken out as raw text
  (``from_json(body, array<string>)``), then parsed one by one with a declared all-text schema,
  so one bad element is quarantined alone instead of spoiling the whole file, and keys that differ
  only in case (``HAND_ID`` and ``hand_id``) never collide.
* CSV sheets are read by header name per file: the header is parsed into a list of normalised
  names and every cell is looked up by its name's position in that list, never by a fixed
  position, so the three sheet layouts can be mixed freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermend.functions.json import is_json_object, parse_partner_batch
from ledgermend.functions.money import is_blank, to_long, to_money, to_money_number
from ledgermend.functions.time import parse_ntz

# --- JSON arrays -------------------------------------------------------------------------------

# Upper-case log columns of plain and stuck exports, then the extra fields of each kind.
LOG_EXPORT_FIELDS = (
    "EVCHOP_ID", "GAME_TYPE", "TOURNAMENT_TYPE", "BIG_BLIND", "HAND_ID", "TABLE_ID", "NO_OF_USERS",
    "TRANSACTION_AMOUNT", "TRANSACTION_ID", "TRANSACTION_TYPE_ID", "TRANSACTION_STATUS_ID",
    "IS_PROCESSED", "PAYLOAD", "META_DATA", "CREATED_DATE", "LAST_UPDATED_DATE",
)
PLAIN_EXTRA_FIELDS = ("noOfUser", "EVCHOP_PROFIT_LOSS", "EVCHOP_FEE", "remaining_pot_after_rake")
STUCK_EXTRA_FIELDS = ("potAfterRake", "splashDropAmount")

LOG_EXPORT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in LOG_EXPORT_FIELDS + PLAIN_EXTRA_FIELDS + STUCK_EXTRA_FIELDS]
)

EXPORT_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


BLOCK_ROWS = 1_000


def spread(rows: DataFrame, position: str) -> DataFrame:
    """Deal raw elements or lines out over all tasks, in blocks of ``BLOCK_ROWS`` of a file.

    The number of tasks follows the measured size of the text, as in any other exchange.
    """
    return rows.repartition("file_id", F.floor(F.col(position) / BLOCK_ROWS))


def json_array_elements(files: DataFrame, *kinds: str, schema: T.StructType | None = None) -> DataFrame:
    """One row per element of each file's JSON array.

    Columns: file_id, kind, bad_file (body is not a JSON array; then one row with NULL
    row_index), row_index, element (raw text), is_object, and ``rec`` (the element parsed with
    ``schema``). The element is parsed inside the generator, so each element is parsed once no
    matter how many of its fields are used downstream.
    """
    chosen = files.where(F.col("kind").isin(*kinds)) if kinds else files
    arr = F.from_json(F.col("body"), T.ArrayType(T.StringType()))
    schema = schema or T.StructType([])

    def parse(e: Column) -> Column:
        return F.struct(
            e.alias("element"),
            is_json_object(e).alias("is_object"),
            F.from_json(e, schema).alias("rec"),
        )

    staged = chosen.select("file_id", "kind", arr.alias("_arr"))
    raw = staged.select(
        "file_id", "kind", F.col("_arr").isNull().alias("bad_file"), F.posexplode_outer("_arr").alias("row_index", "_raw"),
    ).where("bad_file OR row_index IS NOT NULL")
    return spread(raw, "row_index").select(
        "file_id", "kind", "bad_file", F.col("row_index").cast("bigint").alias("row_index"),
        F.explode(F.array(parse(F.col("_raw")))).alias("_el"),
    ).select(
        "file_id",
        "kind",
        "bad_file",
        "row_index",
        F.col("_el.element").alias("element"),
        F.coalesce(F.col("_el.is_object"), F.lit(False)).alias("is_object"),
        F.col("_el.rec").alias("rec"),
    )


def _invalid(raw: Column, parsed: Column) -> Column:
    """A present value that did not parse."""
    return ~is_blank(raw) & parsed.isNull()


def typed_log_exports(files: DataFrame) -> DataFrame:
    """Plain and stuck export elements as typed rows with a ``reason`` (NULL when valid).

    Numbers may be JSON numbers or numeric text; stuck amounts are text where blank means 0.00.
    """
    el = json_array_elements(files, "plain", "stuck", schema=LOG_EXPORT_SCHEMA)
    rec = F.col("rec")
    is_obj = F.col("is_object")
    stuck = F.col("kind") == "stuck"
    plain = F.col("kind") == "plain"

    def f(name: str) -> Column:
        return rec[name]

    longs = {
        "evchop_id": "EVCHOP_ID",
        "hand_id": "HAND_ID",
        "table_id": "TABLE_ID",
        "no_of_users": "NO_OF_USERS",
    }
    ints = {
        "transaction_type_id": "TRANSACTION_TYPE_ID",
        "transaction_status_id": "TRANSACTION_STATUS_ID",
        "is_processed": "IS_PROCESSED",
    }
    moneys = {"big_blind": "BIG_BLIND", "transaction_amount": "TRANSACTION_AMOUNT"}
    dates = {"created_date": "CREATED_DATE", "last_updated_date": "LAST_UPDATED_DATE"}
    plain_nums = {
        "evchop_profit_loss": "EVCHOP_PROFIT_LOSS",
        "evchop_fee": "EVCHOP_FEE",
        "remaining_pot_after_rake": "remaining_pot_after_rake",
    }

    typed: dict[str, Column] = {}
    problems: list[tuple[Column, str]] = [(~is_obj, "not_an_object")]
    for out, src in longs.items():
        typed[out] = to_long(f(src))
        problems.append((_invalid(f(src), typed[out]), f"bad_{out}"))
    for out, src in ints.items():
        typed[out] = to_long(f(src)).cast("int")
        problems.append((_invalid(f(src), typed[out]), f"bad_{out}"))
    for out, src in moneys.items():
        typed[out] = to_money_number(f(src))
        problems.append((_invalid(f(src), typed[out]), f"bad_{out}"))
    for out, src in dates.items():
        typed[out] = parse_ntz(F.trim(f(src)), EXPORT_DATE_FORMAT)
        problems.append((_invalid(f(src), typed[out]), f"bad_{out}"))
    typed["no_of_user"] = F.when(plain, to_long(f("noOfUser")))
    problems.append((plain & _invalid(f("noOfUser"), typed["no_of_user"]), "bad_no_of_user"))
    for out, src in plain_nums.items():
        typed[out] = F.when(plain, to_money_number(f(src)))
        problems.append((plain & _invalid(f(src), typed[out]), f"bad_{out}"))
    for out, src in (("pot_after_rake", "potAfterRake"), ("splash_drop_amount", "splashDropAmount")):
        value = F.when(stuck, F.when(is_blank(f(src)), F.lit(0).cast("decimal(18,2)")).otherwise(to_money_number(f(src))))
        typed[out] = value
        problems.append((stuck & _invalid(f(src), to_money_number(f(src))), f"bad_{out}"))

    reason = F.when(F.col("bad_file"), F.lit("not_a_json_array"))
    for cond, name in problems:
        reason = reason.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    return settle(
        el,
        [
            F.col("file_id"),
            F.col("row_index"),
            F.col("kind"),
            *[v.alias(k) for k, v in typed.items()],
            F.trim(f("TRANSACTION_ID")).alias("transaction_id"),
            f("GAME_TYPE").alias("game_type"),
            f("TOURNAMENT_TYPE").alias("tournament_type"),
            f("PAYLOAD").alias("payload"),
            f("META_DATA").alias("meta_data"),
            reason.alias("reason"),
        ],
    )


# --- partner batches ---------------------------------------------------------------------------

PARTNER_ROW = T.StructType(
    [
        T.StructField("TRANSACTION_ID", T.StringType()),
        T.StructField("PAYLOAD", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)


def partner_rows(files: DataFrame) -> DataFrame:
    """Partner export elements: file_id, row_index, transaction_id, payload (JSON text), batch (parsed).

    PAYLOAD may be an object or JSON text of one; reading it as a string yields the same JSON
    text either way, which is then parsed with the declared batch schema.
    """
    el = json_array_elements(files, "partner", schema=PARTNER_ROW).where(F.col("element").isNotNull())
    rows = el.select(
        "file_id",
        "row_index",
        F.col("rec.TRANSACTION_ID").alias("transaction_id"),
        F.col("rec.PAYLOAD").alias("payload"),
        F.col("rec.amount").alias("stated_amount"),
    )
    # Parse each batch once, inside a generator, however many of its fields are used.
    return rows.select(
        "*", F.explode(F.array(parse_partner_batch(F.col("payload")))).alias("batch")
    )


# --- CSV sheets --------------------------------------------------------------------------------

# A comma outside double quotes: an even number of quotes follows it up to the end of the line.
_CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Normalised header names (trimmed, leading '# ' removed, lower case) of the sheet columns.
SHEET_LONGS = {
    "evchop_transaction_id": "evchop_transaction_id",
    "hand_id": "hand_id",
    "table_id": "table_id",
    "no_of_users": "no_of_users",
    "transaction_type_id": "transaction_type_id",
    "transaction_status_id": "transaction_status_id",
    "settled_users": "no of users",
}
SHEET_AMOUNTS = {
    "big_blind": "big_blind",
    "transaction_amount": "transaction_amount",
    "debit_pot_after_rake": "debit_pot_after_rake",
    "splash_drop_amount": "splash_drop_amount",
    "evchop_fees": "evchopfees",
    "ev_profitloss": "ev_profitloss",
    "remaining_pot_after_rake": "remaining_pot_after_rake",
    "remaining_splash_drop_amount": "remainingsplashdropamount",
    "splash_drop": "splash_drop",
}
SHEET_TEXTS = {
    "game_type": "game_type",
    "tournament_type": "tournament_type",
    "sheet_transaction_id": "transaction_id",
}
SHEET_DATES = {"created_date": "created_date", "last_updated_date": "last_updated_date"}
SHEET_DATE_FORMAT = "M/d/yyyy H:mm"

# Amount columns a splash credit cannot be built without.
REQUIRED_SHEET_AMOUNTS = (
    "debit_pot_after_rake", "splash_drop_amount", "evchopfees",
    "remaining_pot_after_rake", "remainingsplashdropamount",
)


def _cells(line: Column) -> Column:
    """CSV cells of one line, quotes honoured (a quoted cell may hold commas and doubled quotes), trimmed."""

    def unquote(c: Column) -> Column:
        t = F.trim(c)
        inner = F.regexp_replace(F.regexp_extract(t, r'^"(.*)"$', 1), '""', '"')
        return F.trim(F.when(t.rlike(r'^".*"$'), inner).otherwise(t))

    return F.transform(F.split(line, _CSV_SEPARATOR), unquote)


# Every named sheet column, in one fixed order: output name -> normalised header name.
SHEET_NAMES: dict[str, str] = {**SHEET_LONGS, **SHEET_AMOUNTS, **SHEET_TEXTS, **SHEET_DATES}


def sheet_cells(files: DataFrame) -> DataFrame:
    """One row per data line of every splash sheet, its cells looked up by header name.

    Columns: file_id, line_no (physical, 1-based; header = 1), layout, and one raw text column
    per entry of ``SHEET_NAMES`` (NULL when the file has no such column or the cell is empty).
    A file lacking a required amount column fails the job. Header positions are resolved once
    per file, before the lines are exploded; lines whose cells are all empty are dropped.
    """
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    first_line = F.regexp_extract(body, "^([^\\r\\n]*)", 1)
    header = F.transform(
        _cells(first_line),
        lambda h: F.lower(F.regexp_replace(F.coalesce(h, F.lit("")), r"^#\s*", "")),
    )
    names = list(SHEET_NAMES.items())
    positions = F.array(*[F.array_position(F.col("header"), F.lit(h)).cast("int") for _, h in names])
    missing = F.array_compact(
        F.array(*[F.when(~F.array_contains(F.col("header"), F.lit(n)), F.lit(n)) for n in REQUIRED_SHEET_AMOUNTS])
    )
    # A file without a required amount column fails the job; the check sits in the per-file
    # projection that every row depends on, so it cannot be pruned or pushed into the scan.
    checked_positions = F.when(
        F.size(missing) > 0,
        F.raise_error(
            F.concat(
                F.lit("splash sheet file "),
                F.col("file_id").cast("string"),
                F.lit(" lacks amount column(s): "),
                F.array_join(missing, ", "),
            )
        ).cast("array<int>"),
    ).otherwise(positions)
    layout = (
        F.when(F.array_contains("header", "splash_drop"), "C")
        .when(F.array_contains("header", "splash total fees"), "B")
        .otherwise("A")
    )
    per_file = (
        files.where(F.col("kind") == "splash_sheet")
        .select("file_id", header.alias("header"), F.split(body, "\r?\n").alias("_lines"))
        .select("file_id", checked_positions.alias("_pos"), layout.alias("layout"), "_lines")
    )
    lines = spread(per_file.select("file_id", "_pos", "layout", F.posexplode("_lines").alias("_line", "_text")), "_line")
    exploded = lines.select("file_id", "_pos", "layout", "_line", F.explode(F.array(_cells(F.col("_text")))).alias("cells"))
    non_empty = F.exists("cells", lambda c: c.isNotNull() & (c != F.lit("")))
    raw = F.transform(
        F.col("_pos"),
        lambda p: F.when(p > 0, F.get(F.col("cells"), p - 1)),
    )
    picked = exploded.where((F.col("_line") > 0) & non_empty).select(
        "file_id",
        (F.col("_line") + 1).cast("bigint").alias("line_no"),
        "layout",
        raw.alias("_raw"),
    )
    return picked.select(
        "file_id", "line_no", "layout",
        *[F.when(F.col("_raw")[i] != F.lit(""), F.col("_raw")[i]).alias(out) for i, (out, _) in enumerate(names)],
    )


def typed_sheets(files: DataFrame, blank_amount_is_zero: bool) -> DataFrame:
    """Sheet rows typed by header name, with a ``reason`` (NULL when valid).

    Amount cells that are blank become 0.00 (``blank_amount_is_zero``) or NULL; other text that
    is not a number sends the row to quarantine. A file lacking a required amount column fails
    the job with an error naming the file and the columns.
    """
    rows = sheet_cells(files)
    # Stage 1: convert each looked-up cell once; keep whether the raw text was there.
    typed: dict[str, Column] = {}
    for out in SHEET_LONGS:
        typed[out] = to_long(F.col(out))
    for out in SHEET_AMOUNTS:
        value = to_money(F.col(out))
        if blank_amount_is_zero and out != "splash_drop":
            value = F.when(F.col(out).isNull(), F.lit(0).cast("decimal(18,2)")).otherwise(value)
        typed[out] = value
    for out in SHEET_TEXTS:
        typed[out] = F.col(out)
    for out in SHEET_DATES:
        typed[out] = parse_ntz(F.col(out), SHEET_DATE_FORMAT)
    typed["transaction_id"] = F.concat(F.col("hand_id"), F.col("table_id"))
    checked = [*SHEET_LONGS, *SHEET_AMOUNTS, *SHEET_DATES]
    converted = rows.select(
        "file_id",
        "line_no",
        "layout",
        *[v.alias(k) for k, v in typed.items()],
        *[F.col(c).isNotNull().alias(f"_present_{c}") for c in checked],
    )
    # Stage 2: the first cell that was there but did not convert names the problem.
    reason = F.lit(None).cast("string")
    for c in reversed(checked):
        reason = F.when(F.col(f"_present_{c}") & F.col(c).isNull(), F.lit(f"bad_{c}")).otherwise(reason)
    return settle(converted, [F.col(c) for c in ["file_id", "line_no", "layout", *typed.keys()]] + [reason.alias("reason")])


def settle(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Compute ``columns`` once per row inside a generator.

    Filters on the result (for example on a rejection reason) then stay above this step instead
    of being pushed down and re-evaluating every conversion inside the filter.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


# --- export files on disk ---------------------------------------------------------------------------


def export_files_from_paths(spark, paths: list[str] | str, kind: str) -> DataFrame:
    """Raw export files read from storage as an ``export_files``-shaped frame (one row per file).

    Each file is read whole (``wholetext``), so a multi-line JSON array or a CSV sheet with its
    header stays in one row and is parsed by the same per-file steps as stored exports. ``kind``
    is one of 'plain', 'stuck', 'partner' or 'splash_sheet'.
    """
    raw = spark.read.text(paths, wholetext=True)
    return raw.select(
        F.xxhash64(F.input_file_name()).alias("file_id"),
        F.input_file_name().alias("file_name"),
        F.lit(kind).alias("kind"),
        F.current_timestamp().cast("timestamp_ntz").alias("exported_at"),
        F.col("value").alias("body"),
    )


def read_json_export(spark, paths: list[str] | str, kind: str) -> DataFrame:
    """Typed rows of plain or stuck JSON export files on storage (each file one JSON array).

    Invalid elements are kept with a ``reason``; filter ``reason IS NULL`` for the valid rows.
    """
    return typed_log_exports(export_files_from_paths(spark, paths, kind))


def read_csv_sheet(spark, paths: list[str] | str, blank_amount_is_zero: bool = False) -> DataFrame:
    """Typed rows of splash sheets on storage, each file read by its own header names."""
    return typed_sheets(export_files_from_paths(spark, paths, "splash_sheet"), blank_amount_is_zero)


def extract_partner_payload(files: DataFrame) -> DataFrame:
    """The stored partner requests, unchanged: file_id, row_index, transaction_id, payload (JSON text)."""
    return partner_rows(files).select("file_id", "row_index", "transaction_id", "payload")
