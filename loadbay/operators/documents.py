"""Derive changes to labels, trailer reports and tracking numbers from carrier responses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.functions.times import timestamp_literal
from loadbay.operators.cartons import OUTBOUND
from loadbay.operators.grouping import last_by, aggregate_by_key
from loadbay.operators.joins import skew_join, prefilter
from loadbay.operators.labels import live_labels
from loadbay.operators.ordering import with_surrogate_ids, with_running_max
from loadbay.operators.sizing import is_broadcastable
from loadbay.sources.scratch import materialize

CARTON_NUMBER = "carton_number"

# Initial values for a new label document; both are 0 for a new trailer report.
NEW_LABEL_DEFAULTS = {"print_count": 1, "stat_code": 2}

# Event aggregates per carton number. Each can be reapplied to its own output, so a streaming
# job can merge a new batch into its existing state.
EVENT_AGGREGATES = (
    "sum(creates) AS creates",
    "sum(cancels) AS cancels",
    "max(last_event) AS last_event",
    "max(last_cancel) AS last_cancel",
    "max(last_label) AS last_label",
    "max(last_tracking) AS last_tracking",
)

_DOC_DETAILS = (
    "doc_id",
    "ship_via AS doc_via",
    "doc_url",
    "print_count",
    "stat_code",
    "created_dttm",
)


def responses_to_events(responses: DataFrame) -> DataFrame:
    """Map successful `parse_carton_responses` rows to events in the `EVENT_AGGREGATES` schema."""
    return (
        responses.where(f"outcome = 'ok' AND {CARTON_NUMBER} IS NOT NULL")
        .selectExpr(
            "*", "struct(created_dttm, is_recovery, req_resp_id, seq_no) AS place"
        )
        .selectExpr(
            CARTON_NUMBER,
            "IF(is_cancel, 0L, 1L) AS creates",
            "IF(is_cancel, 1L, 0L) AS cancels",
            "place AS last_event",
            "IF(is_cancel, place, NULL) AS last_cancel",
            "IF(label_url IS NULL, NULL, struct(place, label_url, ship_via)) AS last_label",
            "IF(tracking_nbr != '0', struct(place, tracking_nbr), NULL) AS last_tracking",
        )
    )


def aggregate_events(responses: DataFrame) -> DataFrame:
    """Compute event counts and the latest event of each type per carton number.

    Each event overwrites earlier state, so a replay needs only these latest events, regardless
    of the length of the carton's history.
    """
    return aggregate_by_key(
        responses_to_events(responses), [CARTON_NUMBER], *EVENT_AGGREGATES
    )


def since_last_cancel_sql(event: str, field: str, null_if: str = "false") -> str:
    """Return SQL for an `EVENT_AGGREGATES` field, null after a later cancel or when `null_if`."""
    return f"IF({event}.place < last_cancel OR {null_if}, NULL, {event}.{field})"


def derive_current_state(totals: DataFrame) -> DataFrame:
    """Derive each number's state and values since its last cancel from `aggregate_events`."""
    return totals.selectExpr(
        CARTON_NUMBER,
        "IF(last_event = last_cancel, 'cancelled', 'active') AS label_state",
        "last_event.created_dttm AS changed_at",
        "creates",
        "cancels",
        f"{since_last_cancel_sql('last_tracking', 'tracking_nbr')} AS tracking_nbr",
        f"{since_last_cancel_sql('last_label', 'label_url')} AS label_url",
    )


def compute_state_changes(
    responses: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Compute state changes per carton number, relative to the already `applied` responses.

    `wipes` indicates that existing labels and the tracking number are cleared; tracking_nbr,
    label_url and ship_via are the values to set afterwards. A late-arriving response never
    overwrites newer values, and a late-arriving cancel reapplies the values from newer creates.
    """
    latest_cols = ("last_cancel", "last_label", "last_tracking")
    totals = aggregate_events(responses)
    if applied is None:
        null_cols = (f"IF(false, {name}, NULL) AS old_{name}" for name in latest_cols)
        totals = totals.selectExpr("*", *null_cols)
    else:
        previous = aggregate_events(prefilter(applied, responses, CARTON_NUMBER))
        previous = previous.selectExpr(
            CARTON_NUMBER, *(f"{name} AS old_{name}" for name in latest_cols)
        )
        totals = totals.join(previous, CARTON_NUMBER, "left")

    def changed_field_sql(event: str, field: str) -> str:
        return f"{since_last_cancel_sql(event, field, f'(NOT wipes AND {event} = old_{event})')} AS {field}"

    merged = totals.withColumns(
        {name: F.greatest(name, f"old_{name}") for name in latest_cols}
    )
    return merged.selectExpr(
        CARTON_NUMBER,
        "creates",
        "cancels",
        "last_cancel IS DISTINCT FROM old_last_cancel AS wipes",
        changed_field_sql("last_tracking", "tracking_nbr"),
        changed_field_sql("last_label", "label_url"),
        changed_field_sql("last_label", "ship_via"),
    )


def create_effects(
    standings: DataFrame, docs: DataFrame, cartons: DataFrame
) -> DataFrame:
    """Return the document upsert and tracking update count from each carton number's creates."""
    carton_counts = (
        _filter_outbound_cartons(cartons, standings).groupBy(CARTON_NUMBER).count()
    )
    return (
        standings.join(get_latest_labels(docs, standings), CARTON_NUMBER, "left")
        .join(carton_counts, CARTON_NUMBER, "left")
        .selectExpr(
            CARTON_NUMBER,
            "IF(label_url IS NULL, 'none', IF(doc_id IS NULL, 'insert', 'update')) AS doc_action",
            "IF(doc_action = 'update', doc_id, NULL) AS doc_id",
            "ship_via",
            "label_url AS doc_url",
            *(
                f"CASE doc_action WHEN 'update' THEN {name} WHEN 'insert' THEN {default} END AS {name}"
                for name, default in NEW_LABEL_DEFAULTS.items()
            ),
            "tracking_nbr",
            "IF(tracking_nbr IS NULL, 0, coalesce(count, 0)) AS cartons_updated",
        )
    )


def recovery_effects(
    standings: DataFrame, docs: DataFrame, cartons: DataFrame
) -> DataFrame:
    """Return `create_effects` with flags for whether a printable label exists before and after."""
    active = live_labels(
        prefilter(
            docs, standings.selectExpr(f"{CARTON_NUMBER} AS object_id"), "object_id"
        )
    )
    printable_flags = active.selectExpr(
        f"tc_lpn_id AS {CARTON_NUMBER}", "startswith(doc_url, 'http') AS usable"
    )
    return (
        create_effects(standings, docs, cartons)
        .join(printable_flags, CARTON_NUMBER, "left")
        .selectExpr(
            "* EXCEPT (print_count, stat_code, usable)",
            "usable IS TRUE AS was_printable",
            f"""IF(stat_code < {codes.VOID_DOC}, startswith(doc_url, 'http'), was_printable)
                AS is_printable""",
        )
    )


def cancel_effects(
    standings: DataFrame, docs: DataFrame, cartons: DataFrame
) -> DataFrame:
    """Count the documents deleted and tracking numbers cleared by cancels, per carton number."""
    label_counts = aggregate_by_key(
        _filter_labels(docs, standings), [CARTON_NUMBER], "count(*) AS held"
    )
    tracking_counts = aggregate_by_key(
        _filter_outbound_cartons(cartons, standings),
        [CARTON_NUMBER],
        "count(tracking_nbr) AS tracked",
    )
    return (
        standings.join(label_counts, CARTON_NUMBER, "left")
        .join(tracking_counts, CARTON_NUMBER, "left")
        .selectExpr(
            CARTON_NUMBER,
            "cancels AS responses",
            "IF(wipes, coalesce(held, 0), 0) AS docs_deleted",
            "IF(wipes, coalesce(tracked, 0), 0) AS cartons_cleared",
        )
    )


def replayed_cartons(
    standings: DataFrame, docs: DataFrame, cartons: DataFrame
) -> DataFrame:
    """Return each outbound carton's tracking number and label state after replaying all events."""
    final_state = standings.join(
        get_latest_labels(docs), CARTON_NUMBER, "full"
    ).selectExpr(
        f"{CARTON_NUMBER} AS tc_lpn_id",
        "creates + cancels AS events",
        "wipes AS wiped",
        "tracking_nbr AS new_tracking",
        "greatest(IF(wiped, 0, doc_count), IF(label_url IS NULL, 0, 1)) AS documents",
        "coalesce(label_url, IF(wiped, NULL, doc_url)) AS doc_url",
    )
    outbound = cartons.where(OUTBOUND).select("lpn_id", "tc_lpn_id", "tracking_nbr")
    return skew_join(outbound, final_state, ["tc_lpn_id"], ["lpn_id"]).selectExpr(
        "lpn_id",
        "tc_lpn_id",
        "coalesce(events, 0) AS event_count",
        "coalesce(new_tracking, IF(wiped, NULL, tracking_nbr)) AS tracking_nbr",
        "coalesce(documents, 0) AS doc_count",
        "doc_url",
    )


def with_earlier_events(
    df: DataFrame, responses: DataFrame, docs: DataFrame
) -> DataFrame:
    """Add point-in-time carton state from the responses strictly before each row's started_at.

    `wiped` indicates that a cancel invalidated the stored labels and tracking number.
    `new_tracking` and `new_label` hold values set since; updates to a void document are ignored.
    """
    latest_cols = ["last_cancel", "last_label", "last_tracking"]
    queries = df.selectExpr(
        "*", "started_at AS moment", "0 AS turn", "feed_id AS tie_break"
    )
    events = responses_to_events(prefilter(responses, df, CARTON_NUMBER)).selectExpr(
        CARTON_NUMBER,
        "last_event.created_dttm AS moment",
        "1 AS turn",
        "last_event.req_resp_id AS tie_break",
        *latest_cols,
    )
    timeline = queries.unionByName(events, allowMissingColumns=True)
    running_state = with_running_max(
        timeline, [CARTON_NUMBER], ["moment", "turn", "tie_break"], latest_cols
    )
    voided = get_latest_labels(docs, df).where(
        f"(stat_code < {codes.VOID_DOC}) IS NOT TRUE"
    )
    voided = voided.selectExpr(CARTON_NUMBER, "true AS voided")
    is_still_void = "(voided AND last_cancel IS NULL)"
    joined = skew_join(
        running_state.where("turn = 0"),
        voided,
        [CARTON_NUMBER],
        ["feed_id"],
        keyed_like=df,
    )
    return joined.selectExpr(
        *df.columns,
        "last_cancel IS NOT NULL AS wiped",
        f"{since_last_cancel_sql('last_tracking', 'tracking_nbr')} AS new_tracking",
        f"{since_last_cancel_sql('last_label', 'label_url', is_still_void)} AS new_label",
    )


def compute_label_changes(
    standings: DataFrame, docs: DataFrame, as_of: datetime, id_offset: int
) -> DataFrame:
    """Turn `compute_state_changes` output into document inserts, updates and deletes (`change`).

    Carton numbers whose documents are already up to date are skipped, making the write idempotent.
    """
    has_defaults = " AND ".join(
        f"{name} = {value}" for name, value in NEW_LABEL_DEFAULTS.items()
    )
    carton_keys = standings.selectExpr(f"{CARTON_NUMBER} AS object_id")
    carton_keys = (
        F.broadcast(carton_keys) if is_broadcastable(carton_keys) else carton_keys
    )
    # Keep only the affected numbers' documents, and materialize them as they are read three times.
    docs = materialize(docs.join(carton_keys, "object_id", "left_semi"))
    pending = (
        standings.join(get_latest_labels(docs), CARTON_NUMBER, "left")
        .selectExpr("*", "doc_url = label_url AND doc_via <=> ship_via AS shown")
        .where(
            f"(shown AND (NOT wipes OR (doc_count = 1 AND {has_defaults}))) IS NOT TRUE"
        )
    )
    cancelled = pending.where("wipes").select(CARTON_NUMBER)
    deletions = skew_join(
        _filter_labels(docs), cancelled, [CARTON_NUMBER], ["doc_id"], "left_semi"
    )
    labelled = pending.where("label_url IS NOT NULL")
    targets = labelled.selectExpr("*", "doc_id IS NULL OR wipes AS is_new")
    upserts = with_surrogate_ids(
        targets, "new_id", [CARTON_NUMBER], id_offset
    ).selectExpr(
        "IF(is_new, new_id, doc_id) AS doc_id",
        f"{CARTON_NUMBER} AS object_id",
        "ship_via",
        f"'{codes.LABEL_DOC}' AS doc_type",
        "label_url AS doc_url",
        *(
            f"IF(is_new, {default}, {name}) AS {name}"
            for name, default in NEW_LABEL_DEFAULTS.items()
        ),
        f"IF(is_new, {timestamp_literal(as_of)}, created_dttm) AS created_dttm",
        f"{timestamp_literal(as_of)} AS last_updated_dttm",
        "IF(is_new, 'insert', 'update') AS change",
    )
    return upserts.unionByName(
        deletions.selectExpr("doc_id", "'delete' AS change"), allowMissingColumns=True
    )


def compute_tracking_changes(standings: DataFrame, cartons: DataFrame) -> DataFrame:
    """Return lpn_id and the new tracking_nbr for outbound cartons whose tracking number changes."""
    updates = standings.where("tracking_nbr IS NOT NULL OR wipes").selectExpr(
        f"{CARTON_NUMBER} AS tc_lpn_id", "tracking_nbr AS new_tracking"
    )
    return (
        skew_join(cartons.where(OUTBOUND), updates, ["tc_lpn_id"], ["lpn_id"], "inner")
        .where("tracking_nbr IS DISTINCT FROM new_tracking")
        .selectExpr("lpn_id", "new_tracking AS tracking_nbr")
    )


def get_latest_labels(
    docs: DataFrame, carton_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest label and doc_count for all carton numbers, or at least `carton_keys`."""
    return last_by(
        _filter_labels(docs, carton_keys),
        [CARTON_NUMBER],
        "doc_id",
        _DOC_DETAILS,
        "count(*) AS doc_count",
    )


def get_labelled_carton_numbers(docs: DataFrame) -> DataFrame:
    """Return carton numbers whose latest label has a URL, without sorting or shuffling URLs."""
    latest = aggregate_by_key(
        _filter_labels(docs),
        [CARTON_NUMBER],
        "max_by(doc_url IS NOT NULL, doc_id) AS labelled",
    )
    return latest.where("labelled")


def trailer_reports(manifests: DataFrame, shipments: DataFrame) -> DataFrame:
    """Build a document per report in successful manifests; `is_known` flags a matched shipment."""
    ship_vias = shipments.selectExpr(
        "tc_shipment_id", "shipment_id", "assigned_ship_via"
    )
    reports = manifests.where("outcome = 'ok'")
    return skew_join(
        reports, ship_vias, ["tc_shipment_id"], ["req_resp_id", "seq_no"]
    ).selectExpr(
        "req_resp_id",
        "seq_no",
        "tc_shipment_id AS object_id",
        "assigned_ship_via AS ship_via",
        f"'{codes.REPORT_DOC}' AS doc_type",
        "report_url AS doc_url",
        "0 AS print_count",
        "0 AS stat_code",
        "shipment_id IS NOT NULL AS is_known",
    )


def _filter_labels(docs: DataFrame, carton_keys: DataFrame | None = None) -> DataFrame:
    labels = docs.where(f"doc_type = '{codes.LABEL_DOC}'").withColumnRenamed(
        "object_id", CARTON_NUMBER
    )
    return (
        labels if carton_keys is None else prefilter(labels, carton_keys, CARTON_NUMBER)
    )


def _filter_outbound_cartons(cartons: DataFrame, carton_keys: DataFrame) -> DataFrame:
    return prefilter(
        cartons.where(OUTBOUND).withColumnRenamed("tc_lpn_id", CARTON_NUMBER),
        carton_keys,
        CARTON_NUMBER,
    )
