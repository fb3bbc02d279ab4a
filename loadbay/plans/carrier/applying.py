"""Jobs that apply carrier responses to the stored document and carton tables."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loadbay import codes
from loadbay.functions.text import is_in
from loadbay.functions.times import DEFAULT_AS_OF, timestamp_literal
from loadbay.operators import documents
from loadbay.operators.joins import pick_by_id
from loadbay.operators.ordering import get_max_value, with_surrogate_ids
from loadbay.operators.responses import (
    parse_carton_responses,
    label_answers,
    manifest_responses,
)
from loadbay.plans.carrier.replies import read_responses
from loadbay.plans.together import run_concurrently
from loadbay.sources.problems import record_errors, build_error_entries, quarantine
from loadbay.sources.schemas import (
    CARRIER_MESSAGES,
    CARTONS,
    LABEL_DOCS,
    LABEL_RESPONSES,
    Table,
)
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

DOCUMENTS_LOCK = "documents"

# Generated document ids start above this value to avoid collisions with ids in future exports.
GENERATED_DOC_ID_BASE = 10**15

# Journal of applied responses. It prevents a response from being applied twice and allows
# late-arriving responses to be ordered correctly.
CARTON_EVENTS = Table(
    "carton_events",
    ("req_resp_id", "seq_no", "is_recovery"),
    """req_resp_id bigint, seq_no int, is_recovery boolean, created_dttm timestamp_ntz,
    outcome string, is_cancel boolean, carton_number string, ship_via string, tracking_nbr string,
    label_url string""",
)

# Reports are staged here with their document ids so an interrupted run creates no duplicates.
TRAILER_REPORTS = Table(
    "trailer_reports",
    ("req_resp_id", "seq_no"),
    f"req_resp_id bigint, seq_no int, {LABEL_DOCS.ddl}",
)

EffectsFn = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def apply_create_responses(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Store the labels and tracking numbers from unapplied create responses.

    Returns the outcome for each carton number. Failed and malformed responses are quarantined.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    return apply_new_responses(
        warehouse, [codes.CREATE_CONTEXT], as_of, documents.create_effects
    )


def apply_cancel_responses(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Delete the labels and clear the tracking numbers of cartons whose cancel is newly confirmed.

    Returns the outcome for each carton number. Failed and malformed responses are quarantined.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    return apply_new_responses(
        warehouse, [codes.CANCEL_CONTEXT], as_of, documents.cancel_effects
    )


def apply_label_responses(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Store the labels and tracking numbers recovered from new get-label responses.

    Returns the outcome for each carton number and whether it had a printable label before and
    after. Voided documents stay voided. Failed and malformed responses are quarantined.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    return apply_new_responses(
        warehouse, [codes.GET_LABEL_CONTEXT], as_of, documents.recovery_effects
    )


def label_state_replay(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replay all creates and cancels in time order onto documents and cartons, e.g. after an outage.

    Returns every outbound carton's tracking number and label. Only differences from the stored
    tables are written, so a rerun completes an interrupted run and picks up new responses.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    with warehouse.lock(DOCUMENTS_LOCK):
        responses = parse_carton_responses(warehouse.messages)
        return _apply_responses(warehouse, responses, as_of, documents.replayed_cartons)


def apply_manifest_responses(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Idempotently store a document for each trailer report in a successful manifest response.

    Returns those documents. Responses for unknown shipments are recorded as errors.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    manifests = read_responses(warehouse, manifest_responses)
    reports = documents.trailer_reports(manifests, warehouse.shipments)
    matched = reports.where("is_known").drop("is_known")
    unmatched = reports.where("NOT is_known AND seq_no = 1")
    errors = build_error_entries(
        unmatched, "response", "req_resp_id", "'unknown_shipment'"
    )
    run_concurrently(
        spark,
        lambda: store_reports(warehouse, matched, as_of),
        lambda: record_errors(warehouse, "apply_manifest_responses", errors),
    )
    return matched


def store_reports(warehouse: Warehouse, reports: DataFrame, as_of: datetime) -> None:
    """Append `trailer_reports` rows to the document table, skipping those already stored."""
    staging_table = warehouse.stored(TRAILER_REPORTS)
    with warehouse.lock(DOCUMENTS_LOCK):
        new_reports = staging_table.unseen(reports).selectExpr(
            "*",
            f"{timestamp_literal(as_of)} AS created_dttm",
            f"{timestamp_literal(as_of)} AS last_updated_dttm",
        )
        staging_table.append(
            with_surrogate_ids(
                new_reports, "doc_id", staging_table.key, _get_max_doc_id(warehouse)
            )
        )
        warehouse.stored(LABEL_DOCS).add_new(staging_table.read())
    warehouse.announce_change()


def apply_new_responses(
    warehouse: Warehouse,
    contexts: Sequence[str],
    as_of: datetime,
    effects_fn: EffectsFn,
) -> DataFrame:
    """Apply unapplied responses for the given contexts and return the result of `effects_fn`."""
    with warehouse.lock(DOCUMENTS_LOCK):
        return _apply_responses(
            warehouse, _get_unapplied_responses(warehouse, contexts), as_of, effects_fn
        )


def apply_to_new_export(warehouse: Warehouse, as_of: datetime) -> None:
    """Apply new creates and cancels, and backfill earlier ones onto rows new in this export.

    Earlier responses are read from the journal rather than reparsed. They trigger no writes for
    rows that already reflect them.
    """
    with warehouse.lock(DOCUMENTS_LOCK):
        unapplied = _get_unapplied_responses(
            warehouse, [codes.CREATE_CONTEXT, codes.CANCEL_CONTEXT]
        )
        _apply_responses(
            warehouse,
            unapplied,
            as_of,
            lambda carton_states, *_: carton_states,
            with_earlier=True,
        )


def _get_unapplied_responses(
    warehouse: Warehouse, contexts: Sequence[str]
) -> DataFrame:
    """Parse responses for the given contexts, first filtering out those already in the journal."""
    journal = warehouse.stored(CARTON_EVENTS)

    def filter_unapplied(messages: DataFrame, is_recovery: bool) -> DataFrame:
        keys = messages.selectExpr(
            "req_resp_id", "1 AS seq_no", f"{is_recovery} AS is_recovery"
        )
        if not journal.is_new():
            batches = pick_by_id(messages, journal.unseen(keys), "req_resp_id")
            messages = reduce(
                DataFrame.union, map(materialize, batches), messages.limit(0)
            )
        # New responses are concentrated in a few files, so repartition to spread the work.
        return messages.repartition("req_resp_id")

    parsed_dfs = []
    if logged_contexts := set(contexts) - {codes.GET_LABEL_CONTEXT}:
        predicate = f"msg_type = 'RESPONSE' AND {is_in('message_context', sorted(logged_contexts))}"
        parsed_dfs.append(
            parse_carton_responses(
                filter_unapplied(warehouse.messages.where(predicate), False)
            )
        )
    if codes.GET_LABEL_CONTEXT in contexts:
        parsed_dfs.append(
            label_answers(filter_unapplied(warehouse.label_answers, True))
        )
    return reduce(DataFrame.unionByName, parsed_dfs)


def _apply_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    effects_fn: EffectsFn,
    with_earlier: bool = False,
) -> DataFrame:
    """Apply the responses and return the result of `effects_fn` on the pre-update tables.

    Existing rows are patched with only the changed columns. The journal is written last, so a
    response is marked as applied only after both tables reflect it. If `with_earlier` is set,
    journaled responses are reapplied too, since the tables may not reflect them.
    """
    docs = warehouse.docs
    cartons = warehouse.cartons
    journal = warehouse.stored(CARTON_EVENTS)
    spark = warehouse.spark
    patches = warehouse.stored(CARTONS.patches)
    parsed, max_doc_id = run_concurrently(
        spark, lambda: materialize(responses), lambda: _get_max_doc_id(warehouse)
    )
    if journal.is_new():
        changes = documents.compute_state_changes(parsed)
    elif with_earlier:
        changes = documents.compute_state_changes(
            parsed.unionByName(journal.read(), allowMissingColumns=True)
        )
    else:
        changes = documents.compute_state_changes(
            parsed, journal.read().join(parsed, journal.key, "left_anti")
        )
    carton_states = materialize(changes)
    failed = parsed.where("seq_no = 1 AND outcome != 'ok'")
    run_concurrently(
        spark,
        lambda: _merge_doc_changes(
            warehouse,
            documents.compute_label_changes(carton_states, docs, as_of, max_doc_id),
        ),
        lambda: patches.merge(
            documents.compute_tracking_changes(carton_states, cartons)
        ),
        lambda: quarantine(
            warehouse, CARRIER_MESSAGES, failed.where("NOT is_recovery"), "outcome"
        ),
        lambda: quarantine(
            warehouse, LABEL_RESPONSES, failed.where("is_recovery"), "outcome"
        ),
    )
    journal.add_new(parsed)
    journal.tidy()
    warehouse.announce_change()
    return effects_fn(carton_states, docs, cartons)


def _merge_doc_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    changes = materialize(changes)
    full_row_changes = changes.where("change != 'update'")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.stored(LABEL_DOCS).merge(
            full_row_changes, delete_when="change = 'delete'"
        ),
        lambda: warehouse.stored(LABEL_DOCS.patches).merge(
            changes.where("change = 'update'")
        ),
    )


def _get_max_doc_id(warehouse: Warehouse) -> int:
    """Return the highest generated document id, or `GENERATED_DOC_ID_BASE` if there is none.

    A deleted document's id stays reserved while it has a patch, which a new document would inherit.
    """
    tables = (
        warehouse.stored(t).read()
        for t in (LABEL_DOCS, LABEL_DOCS.patches, TRAILER_REPORTS)
    )
    used_ids = (
        df.where(f"doc_id > {GENERATED_DOC_ID_BASE}").select("doc_id") for df in tables
    )
    return max(get_max_value(*used_ids), GENERATED_DOC_ID_BASE)
