"""Delivery of written plans to the wallet service, one request per row, with every outcome recorded.

Delivery starts from written plans and first decides which rows may be sent. Rows without an id or a total,
rows whose id the ledger has already credited or reconciled, rows that contradict each other and repeats are
excluded, each with its reason on record, so planned rows equal sent rows plus excluded rows.

The rest is written as a queue of bounded groups. Before a group is sent, its intent is recorded; after it, its
outcomes are. A later run leaves out what was delivered or refused.

No request is sent twice by itself. Whatever may have reached the service without a recorded reply is reported as
``unconfirmed`` and left alone from then on: requests of a run that stopped, requests of a task whose worker was lost
(Spark repeats the task, but the repeated attempt only records them), and requests that ended in an error after which
the service may have paid, such as a timeout. Each group is sent from its own stored files without a shuffle, so a
lost executor can only repeat tasks, which know that they are repeated, and never a whole stage.
``resolve_unconfirmed`` settles such requests later by what the ledgers show.

A transport is any picklable callable taking the request as a dict and returning a reply dict
(``{"response": bool, "idempotent": bool, ...}``) or raising. It raises ``NotSent`` (or lets a refused connection
through) if the request certainly never left; such a request is ``failed`` and sent again by the next run. The default
transport sends nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermend.config import DEFAULT_CONFIG, RepairConfig
from ledgermend.operators.partner_requests import CALLS, booked_batches
from ledgermend.operators.repair import applied_keys
from ledgermend.plans.sinks import write_table
from ledgermend.session import output_path
from ledgermend.sources.tables import scan_ledger
from ledgermend.streaming.versioned import filesystem

Transport = Callable[[dict], dict]

OUTCOME_SCHEMA = (
    "run_id string, flow string, transaction_id string, transaction_type string, status string, "
    "response boolean, idempotent boolean, error string, reply string, attempted_at timestamp"
)
INTENT_SCHEMA = "run_id string, flow string, transaction_id string, transaction_type string, intended_at timestamp"
KEYS = ["transaction_id", "transaction_type"]
GROUP_ROWS = 10_000  # requests sent between two records of intent
WAIT = dt.timedelta(hours=1)  # how long the service may take to book a request


class NotSent(Exception):
    """Raised by a transport for a request that certainly did not reach the service."""


def dry_run(request: dict) -> dict:
    """The default transport: sends nothing."""
    return {"dry_run": True}


def _send_all(transport: Transport, run_id: str, reply_field: str | None):
    """Sends each request once. A repeated attempt of a task sends nothing, as the first one may have sent anything."""
    sends = transport is not dry_run

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repeated = sends and TaskContext.get().attemptNumber() > 0
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                request = json.loads(rec["request"])
                row = {
                    "run_id": run_id,
                    "flow": rec["flow"],
                    "transaction_id": rec["transaction_id"],
                    "transaction_type": rec["transaction_type"],
                    "response": None,
                    "idempotent": None,
                    "error": None,
                    "reply": None,
                    "attempted_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                }
                if repeated:
                    row |= {"status": "unconfirmed", "error": "a worker was lost while sending it or its neighbours"}
                    out.append(row)
                    continue
                try:
                    reply = transport(request) or {}
                    row["reply"] = json.dumps(reply, sort_keys=True, default=str)
                    if reply.get("dry_run"):
                        row["status"] = "dry_run"
                    else:
                        ok = bool(reply.get(reply_field or "response"))
                        row["response"] = ok
                        row["idempotent"] = bool(reply.get("idempotent", False))
                        row["status"] = "delivered" if ok else "refused"
                except Exception as exc:  # every failure becomes a recorded outcome
                    row["status"] = "failed" if isinstance(exc, (NotSent, ConnectionRefusedError)) else "unconfirmed"
                    row["error"] = f"{type(exc).__name__}: {exc}"
                out.append(row)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in OUTCOME_SCHEMA.split(", ")])

    return send


def deliver(
    requests: DataFrame,
    transport: Transport,
    ack_path: str,
    reply_field: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Send each request that is not settled, record everything, and return this run's outcomes.

    ``requests`` has flow, transaction_id, transaction_type, request (JSON text) and, optionally, excluded (the
    reason why a row must not be sent).
    """
    spark = requests.sparkSession
    run_id = uuid.uuid4().hex
    if "excluded" not in requests.columns:
        requests = sendable(requests)
    known = _latest(spark, ack_path)
    queue = f"{ack_path}/queue/{run_id}"
    (
        requests.join(known, KEYS, "left")
        .where("excluded IS NOT NULL OR settled IS NULL OR NOT settled")
        .withColumn("state", F.when(F.col("excluded").isNotNull(), "excluded")
                    .when(F.col("status") == "unconfirmed", "unconfirmed").otherwise("ready"))
        .select("flow", *KEYS, "request", "excluded", "state")
        .write.parquet(queue)
    )
    queued = spark.read.parquet(queue)
    _record(
        queued.where("state <> 'ready'").select(
            F.lit(run_id).alias("run_id"), "flow", *KEYS, F.col("state").alias("status"),
            F.lit(None).cast("boolean").alias("response"), F.lit(None).cast("boolean").alias("idempotent"),
            F.coalesce("excluded", F.lit("an earlier run stopped while sending it")).alias("error"),
            F.lit(None).cast("string").alias("reply"), F.current_timestamp().alias("attempted_at")),
        f"{ack_path}/outcomes")
    ready = queued.where("state = 'ready'").select("flow", *KEYS, "request")
    groups = -(-ready.count() // GROUP_ROWS)
    n = parallelism or spark.sparkContext.defaultParallelism
    # Each of the n tasks writes one file per group, which n tasks then send.
    (ready.withColumn("send_group", F.pmod(F.xxhash64(*KEYS), F.lit(max(groups, 1))))
     .repartition(n, *KEYS).write.partitionBy("send_group").parquet(f"{queue}-groups"))
    for group in range(groups):
        path = f"{queue}-groups/send_group={group}"
        if not _exists(spark, path):
            continue
        now = spark.read.schema(ready.schema).parquet(path)
        if transport is not dry_run:
            _record(now.select(F.lit(run_id).alias("run_id"), "flow", *KEYS, F.current_timestamp().alias("intended_at")),
                    f"{ack_path}/intents")
        _record(now.mapInPandas(_send_all(transport, run_id, reply_field), OUTCOME_SCHEMA),
                f"{ack_path}/outcomes")
    return _stored(spark, f"{ack_path}/outcomes", OUTCOME_SCHEMA).where(F.col("run_id") == run_id)


def sendable(requests: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """``requests`` with ``excluded``: why a row must not be sent, or NULL for the one row per key that may be.

    Optional columns: ``rank`` (of flows that plan the same id, the lowest sends it) and ``payable`` (false if the
    amounts are incomplete). ``applied`` holds the keys that the ledger has settled already.
    """
    extra = {"rank": F.lit(0), "payable": F.lit(True)}
    rows = requests.withColumns({c: v for c, v in extra.items() if c not in requests.columns})
    broken = (
        F.when(F.col("transaction_id").isNull() | F.col("transaction_type").isNull(), "missing_id")
        .when(F.col("request").isNull() | ~F.coalesce("payable", F.lit(False)), "missing_amount")
    )
    rows = rows.withColumn("excluded", broken)
    if applied is not None:
        rows = rows.join(applied.select(*KEYS, F.lit(True).alias("applied")), KEYS, "left").withColumn(
            "excluded", F.coalesce("excluded", F.when(F.col("applied"), "already_applied"))).drop("applied")
    # Sound rows of one key are a retry or two; broken ones may be many, so they stand alone.
    key = [*KEYS, F.when(F.col("excluded").isNotNull(), F.xxhash64("flow", "request", F.monotonically_increasing_id()))]
    same, of_flow = Window.partitionBy(*key), Window.partitionBy(*key, "rank")
    return (
        rows.withColumn("first_rank", F.min("rank").over(same))
        .withColumn("differs", F.min("request").over(of_flow) != F.max("request").over(of_flow))
        .withColumn("copy", F.row_number().over(of_flow.orderBy("request")))
        .withColumn("excluded", F.coalesce(
            "excluded", F.when(F.col("rank") > F.col("first_rank"), "other_flow").when(F.col("differs"), "conflict")
            .when(F.col("copy") > 1, "repeat")))
        .select("flow", *KEYS, "request", "excluded")
    )


def _record(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = filesystem(spark, path)
    return fs.exists(p)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A record table; empty if no run has written to it yet."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def _known_outcomes(spark: SparkSession, ack_path: str) -> DataFrame:
    return _stored(spark, f"{ack_path}/outcomes", OUTCOME_SCHEMA).where("status NOT IN ('excluded', 'unconfirmed')")


def _unconfirmed(spark: SparkSession, ack_path: str) -> DataFrame:
    """Intents whose run recorded no certain outcome for them."""
    known = _known_outcomes(spark, ack_path).select("run_id", *KEYS)
    return _stored(spark, f"{ack_path}/intents", INTENT_SCHEMA).join(known, ["run_id", *KEYS], "left_anti")


def _latest(spark: SparkSession, ack_path: str) -> DataFrame:
    """Latest status of each request ever tried, and whether that settles it."""
    outcomes = _known_outcomes(spark, ack_path)
    lost = _unconfirmed(spark, ack_path).select(*KEYS, F.lit("unconfirmed").alias("status"), F.col("intended_at").alias("attempted_at"))
    return (
        outcomes.select(*KEYS, "status", "attempted_at").union(lost).groupBy(*KEYS)
        .agg(F.max_by("status", "attempted_at").alias("last"),
             F.bool_or(F.col("status").isin("delivered", "refused")).alias("settled"),
             F.bool_or(F.col("status") == "unconfirmed").alias("unconfirmed"),
             F.max_by("status", F.when(F.col("status").isin("delivered", "refused"), F.col("attempted_at"))).alias("final"))
        .select(*KEYS, "settled", F.when(F.col("settled"), F.col("final")).when(F.col("unconfirmed"), "unconfirmed")
                .otherwise(F.col("last")).alias("status"))
    )


def resolve_unconfirmed(spark: SparkSession, ack_path: str, booked: DataFrame, wait: dt.timedelta = WAIT) -> DataFrame:
    """Settle unconfirmed requests by the ledgers; one row per request with its ``resolution``.

    ``booked`` has transaction_id, transaction_type and ``complete``: whether all that the request pays is booked, or
    only a part. It must be read from ledgers that are up to date. The resolution is 'confirmed' (paid in full; recorded
    as delivered), 'released' (nothing is booked; the next delivery sends it), 'partly_paid' (stays unconfirmed, as
    sending it again could pay a part twice) or 'waiting' (sent less than ``wait`` ago, so the service may still book it).
    """
    resolution = (
        F.when(F.col("complete"), "confirmed")
        .when(F.col("intended_at") > F.current_timestamp() - F.lit(wait), "waiting")
        .when(F.col("complete").isNull(), "released").otherwise("partly_paid")
    )
    ledger = booked.groupBy(*KEYS).agg(F.bool_and("complete").alias("complete"))
    # Written before it is recorded, as the records decide what is unconfirmed.
    resolved = write_table(
        _unconfirmed(spark, ack_path).join(ledger, KEYS, "left").select(
            "run_id", "flow", *KEYS, "intended_at", resolution.alias("resolution")),
        f"{ack_path}/resolutions/{uuid.uuid4().hex}")
    paid = F.col("resolution") == "confirmed"
    _record(
        resolved.where("resolution IN ('confirmed', 'released')").select(
            "run_id", "flow", *KEYS, F.when(paid, "delivered").otherwise("released").alias("status"),
            F.when(paid, F.lit(True)).alias("response"), F.lit(None).cast("boolean").alias("idempotent"),
            F.when(paid, "no reply; the ledger shows it as paid").otherwise("no reply; the ledger does not show it").alias("error"),
            F.lit(None).cast("string").alias("reply"), F.current_timestamp().alias("attempted_at")),
        f"{ack_path}/outcomes")
    return resolved


def deliver_credits(requests: DataFrame, transport: Transport, ack_path: str) -> DataFrame:
    """Send credit requests (flow, transaction_id, transaction_type, request) one per row."""
    return deliver(requests, transport, ack_path, "response")


def deliver_partner_batches(batches: DataFrame, transport: Transport, ack_path: str) -> DataFrame:
    """Send partner batches one per row; the batch flag is ``transaction_successful``."""
    return deliver(batches, transport, ack_path, "transaction_successful")


# --- credit plans ------------------------------------------------------------------------------------

FLOW_ORDER = ("stuck", "splash", "plain")


def wallet_request(config: RepairConfig = DEFAULT_CONFIG) -> Column:
    """The body of the wallet's credit call, from the columns that all credit plans share."""
    return F.struct(
        F.col("hand_id").alias("handID"), F.lit(config.credit_status).alias("status"), F.lit(0).alias("revenue"),
        F.col("table_id").alias("tableID"), F.col("big_blind").alias("bigBlind"), F.col("no_of_user").alias("noOfUser"),
        F.lit(0).alias("debitAmount"), F.lit(0).alias("creditAmount"), F.col("mini_game_type").alias("miniGameType"),
        F.col("transaction_id").alias("transactionID"), F.col("tournament_type").alias("tournamentType"),
        F.lit(config.credit_type).alias("transactionType"),
        F.struct(F.col("pot_after_rake").alias("potAfterRake"),
                 F.col("splash_drop_amount").alias("splashDropAmount")).alias("evChopDebitAmount"),
        F.struct(F.col("evchop_fees").alias("evChopFees"),
                 F.col("remaining_pot_after_rake").alias("remainingPotAfterRake"),
                 F.col("remaining_splash_drop_amount").alias("remainingSplashDropAmount")).alias("evChopCreditAmount"),
        F.to_json(F.struct(F.lit(config.credit_message).alias("message"))).alias("evChopCreditMetaData"),
    )


def credit_requests(plans: dict[str, DataFrame], config: RepairConfig = DEFAULT_CONFIG,
                    applied: DataFrame | None = None) -> DataFrame:
    """Every row of the written plans as a wallet request, with the reason if it must not be sent.

    An id planned by more than one flow is sent once, by the first flow in stuck, splash, plain
    order, the same order the routing report uses. ``applied`` holds keys the ledger has settled.
    """
    parts = [
        plan.select(
            F.lit(flow).alias("flow"),
            F.lit(FLOW_ORDER.index(flow) if flow in FLOW_ORDER else len(FLOW_ORDER)).alias("rank"),
            "transaction_id",
            F.lit(config.credit_type).alias("transaction_type"),
            F.to_json(wallet_request(config)).alias("request"),
            F.col("credit_total").isNotNull().alias("payable"),
        )
        for flow, plan in plans.items()
    ]
    return sendable(reduce(DataFrame.unionByName, parts), applied)


def _planned_credits(spark: SparkSession, source: str, config: RepairConfig) -> DataFrame:
    applied = applied_keys(scan_ledger(spark, source, "txn_log"), config)
    return credit_requests(written_credit_plans(spark, source, config), config, applied)


def credit_delivery_run(
    spark: SparkSession,
    source: str,
    config: RepairConfig = DEFAULT_CONFIG,
    transport: Transport = dry_run,
) -> DataFrame:
    """Write the plain, splash and stuck plans, then deliver them (dry run unless a transport is given)."""
    return deliver(_planned_credits(spark, source, config), transport, output_path(spark, "deliveries", "credits"))


def written_credit_plans(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Write the plain, splash and stuck credit plans and return them as written."""
    from ledgermend.plans import exports, repair

    return {
        "plain": repair.plain_repair_run(spark, source, config),
        "splash": exports.splash_repair_run(spark, source, config),
        "stuck": repair.stuck_refund_from_log(spark, source, config),
    }


# --- partner batches -----------------------------------------------------------------------------------


def _with_action(payload: Column, action: Column) -> Column:
    """The text of a JSON object with one more field in front."""
    body = F.regexp_extract(payload, r"(?s)^\s*\{(.*)$", 1)
    comma = F.when(F.trim(body).startswith("}"), "").otherwise(", ")
    return F.when(body != "", F.concat(F.lit('{"action": "'), action, F.lit('"'), comma, body))


def partner_delivery_run(
    spark: SparkSession,
    source: str,
    config: RepairConfig = DEFAULT_CONFIG,
    transport: Transport = dry_run,
) -> DataFrame:
    """Send the stored partner batches that may be sent, once each; record the batch flag and every user's result.

    Batches that are unusable, booked already or in conflict are excluded with that reason. The request is the stored batch with ``action`` added, which tells the transport whether to credit or reconcile.
    """
    from ledgermend.plans import statements

    plan = statements.partner_request_run(spark, source, config)
    requests = plan.select(
        F.lit("partner").alias("flow"),
        "transaction_id",
        F.col("call").alias("transaction_type"),
        _with_action(F.col("payload"), F.col("action")).alias("request"),
        F.when(F.col("decision") != "send", F.col("decision")).alias("excluded"),
    )
    outcomes = deliver(requests, transport, output_path(spark, "deliveries", "partners"), "transaction_successful")
    user_results = F.from_json(
        F.col("reply"), "struct<splashUserResponse: array<struct<userId: bigint, response: boolean, idempotent: boolean>>>"
    )
    return outcomes.select(
        "run_id", "transaction_id", "status", F.col("response").alias("batch_successful"), "error",
        F.explode_outer(user_results["splashUserResponse"]).alias("user"),
    ).select(
        "run_id", "transaction_id", "status", "batch_successful", "error",
        F.col("user.userId").alias("user_id"), F.col("user.response").alias("user_response"),
        F.col("user.idempotent").alias("user_idempotent"),
    )


def delivery_status(requests: DataFrame, ack_path: str) -> DataFrame:
    """Where the planned requests stand: per flow and status, the number of requests. Only reads.

    A request with no recorded outcome counts as 'pending', one that must not be sent as 'excluded'.
    """
    if "excluded" not in requests.columns:
        requests = sendable(requests)
    status = F.when(F.col("excluded").isNotNull(), "excluded").otherwise(F.coalesce("status", F.lit("pending")))
    return (
        requests.join(_latest(requests.sparkSession, ack_path), KEYS, "left")
        .groupBy("flow", status.alias("status")).agg(F.count(F.lit(1)).alias("requests"))
    )


def delivery_status_report(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """The latest recorded status of every planned credit request, per flow. Nothing is sent."""
    return delivery_status(_planned_credits(spark, source, config), output_path(spark, "deliveries", "credits"))


def unconfirmed_request_resolution(
    spark: SparkSession,
    source: str,
    config: RepairConfig = DEFAULT_CONFIG,
    wait: dt.timedelta = WAIT,
    deliveries: str | None = None,
) -> DataFrame:
    """Settle credit and partner requests that were sent without a known outcome, by what the ledgers show.

    ``deliveries`` is the folder with the records of the credit and partner deliveries. A credit is paid if the log has a
    credit or reconciliation of its id, a partner batch if the wallet booked the credit of every user in it.
    """
    from ledgermend.plans import exports

    deliveries = deliveries or output_path(spark, "deliveries")
    credits = applied_keys(scan_ledger(spark, source, "txn_log"), config).withColumn("complete", F.lit(True))
    batches = booked_batches(exports.flatten_partner_credits(spark, source, config), scan_ledger(spark, source, "splash_wallet_entries"))
    calls = batches.withColumn("transaction_type", F.explode(F.array(*[F.lit(call) for call in CALLS.values()])))
    return resolve_unconfirmed(spark, f"{deliveries}/credits", credits, wait).unionByName(
        resolve_unconfirmed(spark, f"{deliveries}/partners", calls, wait))
