"""Maintenance rules for the shipment history table.

The sources are joined once into a worksheet with one row per shipment, which holds the history
columns and the current source values as `live_*` columns. Each maintenance step is a predicate
plus column assignments on that row. A full pass is therefore a chain of projections with no
further shuffle, and running a step on its own uses the same rule.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.codes import CANCELLED, CLOSED, OPEN, VERIFIED
from loadbay.functions.text import map_value
from loadbay.functions.times import timestamp_literal
from loadbay.operators import shipments as facts
from loadbay.operators.joins import prefilter
from loadbay.operators.shipments import HEADER, SHIPMENT
from loadbay.operators.sizing import is_broadcastable
from loadbay.sources.schemas import SHIPMENT_HISTORY
from loadbay.sources.scratch import materialize

TOTALS = ("cartons", "weight", "quantity", "nominal_qty")
CLOSE_DATES = ("close_date_first", "close_date_last")
_IDENTITY = ("shipment_id", "shipment_status")
_ROUTING = ("business_partner_id", "route_alias_id")
_CARTON_INPUTS = (
    "lpn_id",
    SHIPMENT,
    "lpn_type",
    "inbound_outbound_indicator",
    "lpn_facility_status",
    "shipped_dttm",
)


@dataclass(frozen=True)
class Sources:
    """The source tables used to build history rows."""

    history: DataFrame
    shipments: DataFrame
    cartons: DataFrame
    invoice_records: DataFrame
    lines: DataFrame
    bom: DataFrame
    scans: DataFrame
    setup: DataFrame

    def only(self, shipment_keys: DataFrame) -> "Sources":
        """Filter the sources to the shipments in the single-column DataFrame `shipment_keys`."""
        cartons, lines = self.cartons, self.lines
        if is_broadcastable(shipment_keys) and not is_broadcastable(lines):
            cartons = materialize(
                prefilter(cartons.select(*_CARTON_INPUTS), shipment_keys, SHIPMENT)
            )
            lines = prefilter(lines, cartons, "lpn_id")
        return replace(
            self,
            history=self.history.join(shipment_keys, SHIPMENT, "left_semi"),
            shipments=self.shipments.join(shipment_keys, SHIPMENT, "left_semi"),
            cartons=cartons,
            lines=lines,
            scans=prefilter(
                self.scans, shipment_keys.toDF("ref_field_1"), "ref_field_1"
            ),
            invoice_records=prefilter(self.invoice_records, shipment_keys, SHIPMENT),
        )

    def due_for(self, step: "Step", as_of: datetime) -> "Sources":
        """Filter the sources to the shipments `step` selects, unless `lines` is broadcastable."""
        if is_broadcastable(self.lines):
            return self
        worksheet = with_as_of(
            join_history_with_shipments(self.history, self.shipments), as_of
        )
        due_shipments = with_invoice_flag(worksheet, self.invoice_records).where(
            step.selects
        )
        return self.only(materialize(due_shipments.select(SHIPMENT)))


def join_history_with_shipments(
    history: DataFrame, shipments: DataFrame, *extra_live_columns: str
) -> DataFrame:
    """Build the base worksheet by full outer joining history to the live status and header.

    shipment_id is null if the history row is missing; live_shipment_id is null if the shipment is.
    """
    live_shipments = shipments.selectExpr(
        SHIPMENT,
        *(f"{name} AS live_{name}" for name in (*_IDENTITY, *extra_live_columns)),
        *(f"{source} AS live_{name}" for name, source in HEADER.items()),
    )
    return history.join(live_shipments, SHIPMENT, "full")


def with_as_of(worksheet: DataFrame, as_of: datetime) -> DataFrame:
    """Add the run timestamp as the `as_of` column used by the rules."""
    return worksheet.selectExpr("*", f"{timestamp_literal(as_of)} AS as_of")


def with_live_totals(
    worksheet: DataFrame, cartons: DataFrame, lines: DataFrame, bom: DataFrame
) -> DataFrame:
    """Add the current on-board totals, including for shipments that exist only in the history."""
    totals = facts.totals_on_board(facts.contents_on_board(cartons, lines, bom))
    return worksheet.join(_add_live_prefix(totals, TOTALS), SHIPMENT, "left").fillna(
        {"live_cartons": 0}
    )


def with_live_close_dates(
    worksheet: DataFrame, scans: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add the current close dates from the scanner log."""
    close_dates = facts.compute_close_dates(scans, shipments)
    return worksheet.join(_add_live_prefix(close_dates, CLOSE_DATES), SHIPMENT, "left")


def with_invoice_flag(worksheet: DataFrame, invoice_records: DataFrame) -> DataFrame:
    """Add has_invoice: true if the shipment has an invoice record, otherwise null."""
    invoice_flags = invoice_records.distinct().selectExpr(
        SHIPMENT, "true AS has_invoice"
    )
    return worksheet.join(invoice_flags, SHIPMENT, "left")


def build_worksheet(sources: Sources, as_of: datetime) -> DataFrame:
    """Build the worksheet with every column the steps need, except the ship notice totals."""
    routed_shipments = facts.with_partner_route(sources.shipments, sources.setup)
    worksheet = with_as_of(
        join_history_with_shipments(sources.history, routed_shipments, *_ROUTING), as_of
    )
    worksheet = with_live_totals(worksheet, sources.cartons, sources.lines, sources.bom)
    worksheet = with_live_close_dates(worksheet, sources.scans, sources.shipments)
    worksheet = with_invoice_flag(worksheet, sources.invoice_records)
    return worksheet.join(
        facts.aggregate_departures(sources.cartons).drop("shipped_cartons"),
        SHIPMENT,
        "left",
    )


def _add_live_prefix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(SHIPMENT, *(f"{name} AS live_{name}" for name in columns))


def select_history_columns(worksheet: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the worksheet onto the history table's schema, plus any extra columns."""
    return worksheet.selectExpr(*SHIPMENT_HISTORY.columns, *extra_columns)


class Step(NamedTuple):
    """A predicate on worksheet rows, and groups of assignments applied in order to the matches."""

    selects: str
    updates: Sequence[Mapping[str, str]]

    def apply(self, worksheet: DataFrame) -> DataFrame:
        """Update the matching rows and return the full worksheet."""
        columns = worksheet.columns
        worksheet = worksheet.selectExpr("*", f"({self.selects}) AS selected")
        for update in self.updates:
            conditional_update = {
                name: f"IF(selected, {value}, {name})" for name, value in update.items()
            }
            worksheet = _apply_assignments(
                worksheet, [*columns, "selected"], conditional_update
            )
        return worksheet.drop("selected")

    def alone(self, worksheet: DataFrame) -> DataFrame:
        """Update the matching rows and return only those rows."""
        columns = worksheet.columns
        worksheet = worksheet.where(self.selects)
        for update in self.updates:
            worksheet = _apply_assignments(worksheet, columns, update)
        return worksheet


def _apply_assignments(
    worksheet: DataFrame, columns: Sequence[str], assignments: Mapping[str, str]
) -> DataFrame:
    return worksheet.selectExpr(
        *(f"{assignments[c]} AS {c}" if c in assignments else c for c in columns)
    )


def _status_predicate(history_status: int, live_status: int) -> str:
    return (
        f"(shipment_status = {history_status} AND live_shipment_status = {live_status})"
    )


# Inserts and rebuilds

REBUILD_ASSIGNMENTS = {
    **{name: f"live_{name}" for name in (*_IDENTITY, *_ROUTING, *HEADER, *TOTALS)},
    **{
        name: f"IF(live_shipment_status = {CLOSED}, live_{name}, NULL)"
        for name in CLOSE_DATES
    },
    "invoice_verified": "'N'",
    "last_updated_dttm": "as_of",
    "invoice_date": "CAST(NULL AS TIMESTAMP_NTZ)",
}

STALE_HOURS = 4
_STALE = f"last_updated_dttm < as_of - INTERVAL {STALE_HOURS} HOURS"
_UNINVOICED = f"{_status_predicate(CLOSED, CLOSED)} AND has_invoice IS NULL"

# The rebuild reason that applies once a row is stale; null if staleness never triggers a rebuild.
REFRESH_REASON = f"""CASE WHEN {_status_predicate(OPEN, OPEN)} THEN 'refresh_open'
                          WHEN {_UNINVOICED} THEN 'refresh_closed' END"""

REBUILD_REASONS = {
    "cancelled": f"shipment_status < {VERIFIED} AND live_shipment_status = {CANCELLED}",
    "refresh_open": f"{_status_predicate(OPEN, OPEN)} AND {_STALE}",
    "closed": _status_predicate(OPEN, CLOSED),
    "refresh_closed": f"{_UNINVOICED} AND {_STALE}",
}

REBUILD_REASON = "CASE {} END".format(
    " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in REBUILD_REASONS.items()
    )
)

INSERT_NEW = Step("shipment_id IS NULL", [REBUILD_ASSIGNMENTS])


def make_rebuild_step(reasons: Sequence[str] = tuple(REBUILD_REASONS)) -> Step:
    """Create the step that rebuilds existing rows matching any of the given reasons."""
    if not reasons or set(reasons) - set(REBUILD_REASONS):
        raise ValueError(
            f"reasons must be some of {list(REBUILD_REASONS)}, not {reasons}"
        )
    return Step(
        " OR ".join(f"({REBUILD_REASONS[name]})" for name in reasons),
        [REBUILD_ASSIGNMENTS],
    )


# Verification against ship notices; these rules require the notice totals on the row.

AWAITS_CARTON_CHECK = f"shipment_status IN ({codes.INVOICED}, {codes.CARTON_MISMATCH})"
AWAITS_ORDER_CHECK = (
    f"shipment_status IN ({codes.CARTONS_VERIFIED}, {codes.ORDER_MISMATCH})"
)
UNVERIFIED = f"shipment_status BETWEEN {codes.INVOICED} AND {codes.ORDER_MISMATCH}"
AWAITS_VERIFICATION = f"({UNVERIFIED} AND live_shipment_status = {CLOSED})"

CARTONS_MATCH = "(asn_cartons <=> cartons AND lpn_qty <=> nominal_qty)"
ORDERS_MATCH = "(po_qty <=> nominal_qty)"
FAILS_CARTON_CHECK = f"({AWAITS_CARTON_CHECK} AND NOT {CARTONS_MATCH})"

# If a row has just failed the carton check, the order check counts no notices for it.
ORDER_QTY = f"IF({FAILS_CARTON_CHECK}, 0L, po_qty)"

CARTON_CHECK_STATUS = (
    f"IF({CARTONS_MATCH}, {codes.CARTONS_VERIFIED}, {codes.CARTON_MISMATCH})"
)
ORDER_CHECK_STATUS = f"IF({ORDERS_MATCH}, {VERIFIED}, {codes.ORDER_MISMATCH})"
DEFAULT_VERIFICATION_STATUS = (
    f"IF({ORDER_QTY} <=> nominal_qty, {VERIFIED}, {codes.ORDER_MISMATCH})"
)
STRICT_VERIFICATION_STATUS = (
    f"IF({FAILS_CARTON_CHECK}, {codes.CARTON_MISMATCH}, {ORDER_CHECK_STATUS})"
)


def build_status_assignments(status_expr: str) -> dict[str, str]:
    """Build assignments that set a post-invoicing status and its verification letter."""
    letter_expr = map_value(status_expr, codes.VERIFICATION_LETTERS)
    return {"shipment_status": status_expr, "invoice_verified": letter_expr}


CARTON_CHECK = Step(
    AWAITS_CARTON_CHECK, [build_status_assignments(CARTON_CHECK_STATUS)]
)
ORDER_CHECK = Step(AWAITS_ORDER_CHECK, [build_status_assignments(ORDER_CHECK_STATUS)])


def make_verify_step(strict: bool = False) -> Step:
    """Create the step that runs both checks. If `strict`, a carton mismatch keeps its status."""
    return Step(
        AWAITS_VERIFICATION,
        [
            build_status_assignments(
                STRICT_VERIFICATION_STATUS if strict else DEFAULT_VERIFICATION_STATUS
            )
        ],
    )


# Invoicing

AWAITS_INVOICING = f"({_status_predicate(CLOSED, CLOSED)} AND has_invoice)"

# Matches the rows that will be ready for invoicing after a pass applies its inserts and rebuilds.
INVOICED_BY_PASS = f"""(live_shipment_status = {CLOSED} AND has_invoice
    AND (shipment_id IS NULL OR shipment_status IN ({OPEN}, {CLOSED})))"""


def make_invoice_step(strict: bool = False) -> Step:
    """Create the step that rebuilds, dates and verifies closed rows that have invoice records."""
    invoice_assignments = {
        **REBUILD_ASSIGNMENTS,
        **build_status_assignments(str(codes.INVOICED)),
        "invoice_date": "first_shipped",
    }
    return Step(
        AWAITS_INVOICING, [invoice_assignments, *make_verify_step(strict).updates]
    )


def get_shipments_to_verify(worksheet: DataFrame) -> DataFrame:
    """Return the shipments a pass will verify, with their invoice date at verification time."""
    return worksheet.where(f"{INVOICED_BY_PASS} OR {AWAITS_VERIFICATION}").selectExpr(
        SHIPMENT, f"IF({INVOICED_BY_PASS}, first_shipped, invoice_date) AS invoice_date"
    )


def get_export_events(worksheet: DataFrame) -> DataFrame:
    """Return the export events emitted by a maintenance pass over the worksheet."""
    return export_events(
        worksheet, closed=REBUILD_REASONS["closed"], invoiced=INVOICED_BY_PASS
    )


def export_events(
    worksheet: DataFrame, closed: str = "false", invoiced: str = "false"
) -> DataFrame:
    """Emit closed and invoiced events, in that order, for the rows matching each predicate."""
    events_expr = f"array_compact(array(IF({closed}, 'closed', NULL), IF({invoiced}, 'invoiced', NULL)))"
    return worksheet.selectExpr(
        SHIPMENT, "as_of", f"posexplode({events_expr})"
    ).selectExpr(
        SHIPMENT, "col AS event_type", "pos + 1 AS seq_no", "as_of AS event_time"
    )


# In-place refresh

CHANGED_FIELD_COUNT = " + ".join(f"IF({name} != live_{name}, 1, 0)" for name in HEADER)

STATS_REFRESH_ASSIGNMENTS = {
    **{name: f"live_{name}" for name in TOTALS},
    "close_date_first": "coalesce(close_date_first, live_close_date_first)",
    "close_date_last": "live_close_date_last",
}


def build_header_assignments(min_changes: int = len(HEADER)) -> dict[str, str]:
    """Build assignments that copy the live header if at least `min_changes` fields differ."""
    return {
        name: f"IF({CHANGED_FIELD_COUNT} >= {min_changes}, live_{name}, {name})"
        for name in HEADER
    }


FINAL_REFRESH = Step(
    f"""hour(as_of) = 1 AND shipment_status = {VERIFIED}
        AND last_updated_dttm < as_of - INTERVAL 1 DAY
        AND invoice_date > as_of - INTERVAL 3 DAYS""",
    [{**build_header_assignments(), **STATS_REFRESH_ASSIGNMENTS}],
)


def run_maintenance_pass(worksheet: DataFrame, strict: bool = False) -> DataFrame:
    """Run one pass. The worksheet must include the notice totals for `get_shipments_to_verify`.

    The totals stay valid for later passes, since only the first can assign a new invoice date.
    """
    for step in (
        INSERT_NEW,
        make_rebuild_step(),
        make_invoice_step(strict),
        make_verify_step(strict),
        FINAL_REFRESH,
    ):
        worksheet = step.apply(worksheet)
    return worksheet


def run_until_converged(worksheet: DataFrame) -> tuple[DataFrame, list[int]]:
    """Run passes until nothing changes; return the worksheet and the changed row count per pass.

    The added `passes` column counts the passes that changed each row.
    """
    row_struct = f"struct({', '.join(SHIPMENT_HISTORY.columns)})"
    worksheet = worksheet.selectExpr("*", "0 AS passes")
    change_counts = []
    while not change_counts or change_counts[-1] > 0:
        updated_worksheet = materialize(
            run_maintenance_pass(
                worksheet.selectExpr("*", f"{row_struct} AS before")
            ).selectExpr(
                "* EXCEPT (before, passes)",
                f"NOT (before <=> {row_struct}) AS changed",
                "passes + int(changed) AS passes",
            )
        )
        change_counts.append(updated_worksheet.where("changed").count())
        worksheet = updated_worksheet.drop("changed")
    return worksheet, change_counts


# Auditing

_IN_BOTH = "shipment_id IS NOT NULL AND live_shipment_id IS NOT NULL"
_CAN_BE_CLOSED = (
    f"(shipment_status = {OPEN} OR shipment_status BETWEEN {CLOSED} AND {VERIFIED})"
)

DRIFT_ISSUES = {
    "missing": "shipment_id IS NULL",
    "orphan": "live_shipment_id IS NULL",
    "stuck": f"""{_IN_BOTH} AND CASE live_shipment_status
        WHEN {OPEN} THEN shipment_status IS DISTINCT FROM {OPEN}
        WHEN {CLOSED} THEN {_CAN_BE_CLOSED} IS NOT TRUE END""",
    "overdue": f"""{_IN_BOTH} AND {UNVERIFIED}
        AND (invoice_date IS NULL OR invoice_date < as_of - INTERVAL 3 DAYS)""",
    "totals": f"""{_IN_BOTH} AND shipment_status = {VERIFIED}
        AND NOT (cartons <=> live_cartons AND nominal_qty <=> live_nominal_qty)""",
}


def detect_drift(worksheet: DataFrame) -> DataFrame:
    """Compare the history with the sources and return one row per shipment and drift issue."""
    issue_exprs = ", ".join(
        f"IF({condition}, '{issue}', NULL)" for issue, condition in DRIFT_ISSUES.items()
    )
    return worksheet.selectExpr(
        SHIPMENT,
        f"explode(array({issue_exprs})) AS issue",
        "shipment_status AS history_status",
        "live_shipment_status AS source_status",
    ).where("issue IS NOT NULL")
