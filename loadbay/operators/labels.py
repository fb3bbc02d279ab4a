"""Build printer markup for carton and error labels, and resolve print commands to actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.functions.text import render_template, is_in, map_value
from loadbay.operators.cartons import (
    ON_BOARD,
    OUTBOUND,
    get_first_carton_per_number_or_null,
)
from loadbay.operators.grouping import first_by, last_by, aggregate_by_key
from loadbay.operators.joins import join_dimension, skew_join
from loadbay.operators.setup import get_route_aliases
from loadbay.operators.ship_via import RULE_INPUTS, with_chosen_via

# Carton label markup as (template, required field) pairs. A fragment is omitted if its required
# field is null. Each %s is replaced with a position from the layout.
LABEL_FRAGMENTS = (
    ("^FO%s^BY4,2.5^B2N,171,N,N,N^FD{number}^FS", None),
    ("^FT%s^A0N,23,32^FD{number}^FS", None),
    ("^FO%s^GB234,84,2^FS", "case_tail"),
    ("^FT%s^A0N,68,94^FD{case_tail}^FS", "case_tail"),
    ("^FT%s^A0N,79,109^FD{route}^FS", "route"),
    ("^FO%s^BY2,2.5^B2N,75,N,N,N^FD{prefix}{body}{zip}^FS", None),
    ("^FT%s^A0N,23,32^FD{prefix} {prefix} {tail} {zip}^FS", None),
    ("^FT%s^A0N,79,109^FD{store}^FS", None),
)

# Fragment positions for the standard layout and for the layout printed lower on the label.
STANDARD_LAYOUT = (
    "20,850 20,1050 530,850 550,915 580,1030 480,1055 480,1165 70,1160".split()
)
LOW_LAYOUT = (
    "30,950 30,1142 540,950 570,1015 600,1100 515,1115 500,1215 80,1210".split()
)

# Placeholder postal code used in the barcode of international cartons.
FOREIGN_ZIP = "11111"

# Error label template and messages.
ERROR_LABEL_TEMPLATE = "^XA^CF0,60,90^FO100,100^FB600,8,1,^FD{text}^FS^FO0020,0820^GB778,003,3,B^FS{block}^XZ"
ERROR_TEXTS = {
    "LOAD": "Carton is already loaded without tracking ID; new label can't be generated",
    "SHPD": "Carton is marked shipped without tracking ID; new label can't be generated",
    "INTL": "Label cannot be generated for International Cartons",
}
OTHER_VIA_TEXT = "Ship via returned as {ship_via}, contact WMS Support"
PRINT_FAILURE_TEXT = (
    "{carton_number} Print errorCode : {error_code}. Contact WMS Support"
)

# Pseudo ship vias for which no shipping label can be generated.
UNLABELLED_VIAS = (*ERROR_TEXTS, "ERRR", "DFLT")

# Print actions that are determined by the ship via alone.
VIA_ACTIONS = {
    "error_label": ("ERRR", "DFLT"),
    "loaded_label": ("LOAD",),
    "shipped_label": ("SHPD",),
    "notice_label": ("INTL", "CLSD", "NSTR", "LTLR"),
    "upgrade": ("UGRD",),
}

# Actions that require a carrier request first, mapped to the command each one queues.
FOLLOW_UPS = {
    "create": codes.CREATE,
    "upgrade": codes.UPGRADE,
    "get_label": codes.GET_LABEL,
}

# The error code printed when an action fails to produce a label.
FAILURE_CODES = {"upgrade": 1, "lookup_error": 2, "create": 4, "get_label": 5}

NEEDS_FOLLOW_UP = is_in("label_action", FOLLOW_UPS)
ERROR_TEXT = map_value(
    "ship_via", ERROR_TEXTS, otherwise=render_template(OTHER_VIA_TEXT)
)

_CHANGED_LABEL_VALUE = """CASE WHEN new_label IS NOT NULL THEN new_label
    WHEN wiped THEN coalesce(new_tracking, carton_number)
    WHEN found_in = 'document' THEN label_value
    ELSE coalesce(new_tracking, label_value) END"""

_LABEL_FIELDS = {
    "number": "label.number",
    "prefix": "substr(label.number, 3, 3)",
    "body": "substr(label.number, 3, 8)",
    "tail": "IF(length(label.number) >= 5, right(label.number, 5), NULL)",
    "case_tail": "label.case_tail",
    "route": "label.route",
    "zip": "label.zip",
    "store": "label.store",
}

# Carton columns needed to build a label, in addition to the carton number.
LABEL_INPUTS = (
    "tc_reference_lpn_id",
    "d_facility_id",
    "d_facility_alias_id",
    "static_route_id",
)


def with_label(
    cartons: DataFrame, facilities: DataFrame, setup: DataFrame
) -> DataFrame:
    """Add a `label` struct of the fields printed on each carton; null if its facility is unknown.

    The markup is much larger than these fields, so it is rendered only after the last shuffle.
    """
    facility_zips = first_by(
        facilities.withColumnRenamed("facility_id", "d_facility_id"),
        ["d_facility_id"],
        "facility_alias_id",
        [
            f"IF(country_code = 'US', coalesce(left(postal_code, 5), ''), '{FOREIGN_ZIP}') AS zip"
        ],
    )
    cartons_with_zip = join_dimension(cartons, facility_zips, "d_facility_id")
    return join_dimension(
        cartons_with_zip, get_route_aliases(setup), "static_route_id"
    ).selectExpr(
        *cartons.columns,
        """IF(zip IS NULL, NULL, struct(
            tc_lpn_id AS number,
            IF(length(tc_reference_lpn_id) >= 4, right(tc_reference_lpn_id, 4), NULL) AS case_tail,
            route_alias_id AS route, zip, d_facility_alias_id AS store)) AS label""",
    )


def label_markup(layout: list[str] = STANDARD_LAYOUT) -> str:
    """Return a SQL expression that renders `label` as markup, or null if `label` is null."""
    fragments = []
    for (template, required_field), position in zip(
        LABEL_FRAGMENTS, layout, strict=True
    ):
        fragment = render_template(template % position, **_LABEL_FIELDS)
        fragments.append(
            f"IF({_LABEL_FIELDS[required_field]} IS NULL, '', {fragment})"
            if required_field
            else fragment
        )
    return f"IF(label IS NULL, NULL, concat({', '.join(fragments)}))"


def error_markup(message_expr: str) -> str:
    """Return a SQL expression for a full error label, with the message above the `label` fields."""
    return render_template(
        ERROR_LABEL_TEMPLATE, text=message_expr, block=label_markup()
    )


def resolve_vias_and_labels(
    cartons: DataFrame, facilities: DataFrame, setup: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per carton number with its chosen ship via and first non-null `label`."""
    first_label_expr = "min_by(label, IF(label IS NULL, NULL, lpn_id)) AS label"
    labelled_cartons = with_label(cartons, facilities, setup)
    unique_cartons = get_first_carton_per_number_or_null(
        labelled_cartons, *RULE_INPUTS, *extra_columns, aggregates=[first_label_expr]
    )
    return with_chosen_via(unique_cartons, setup)


def build_error_labels(
    resolved_cartons: DataFrame, message: str | None = None
) -> DataFrame:
    """Build error labels for the `resolve_vias_and_labels` rows that cannot get a shipping label.

    If `message` is given, every carton number gets an error label with that message.
    """
    error_cartons = resolved_cartons.selectExpr(
        "tc_lpn_id", "chosen_via AS ship_via", "label"
    )
    if message is None:
        error_cartons = error_cartons.where(is_in("ship_via", UNLABELLED_VIAS))
    error_text = F.expr(ERROR_TEXT) if message is None else F.lit(message)
    return error_cartons.withColumn("error_text", error_text).selectExpr(
        "* EXCEPT (label)", f"{error_markup('error_text')} AS label_text"
    )


def live_labels(docs: DataFrame) -> DataFrame:
    """Return the latest non-void label document for each carton number."""
    active_docs = docs.where(
        f"doc_type = '{codes.LABEL_DOC}' AND stat_code < {codes.VOID_DOC}"
    )
    carton_docs = active_docs.withColumnRenamed("object_id", "tc_lpn_id")
    return last_by(carton_docs, ["tc_lpn_id"], "doc_id", ["doc_id", "doc_url"])


def label_holdings(docs: DataFrame) -> DataFrame:
    """Return each carton number's label count, and the id and URL of its latest non-void label."""
    label_docs = docs.where(f"doc_type = '{codes.LABEL_DOC}'")
    active_id_expr = f"IF(stat_code < {codes.VOID_DOC}, doc_id, NULL)"
    label_summary = last_by(
        label_docs,
        ["object_id"],
        active_id_expr,
        ["doc_id", "doc_url"],
        "count(*) AS doc_count",
    )
    return label_summary.withColumnRenamed("object_id", "tc_lpn_id")


def with_label_value(unique_cartons: DataFrame, docs: DataFrame) -> DataFrame:
    """Add label_value, found_in and doc_id to deduplicated cartons with lpn_id and tracking_nbr."""
    return unique_cartons.join(live_labels(docs), "tc_lpn_id", "left").selectExpr(
        *unique_cartons.columns,
        """CASE WHEN doc_id IS NOT NULL THEN doc_url
                WHEN lpn_id IS NULL THEN '0'
                ELSE coalesce(tracking_nbr, tc_lpn_id) END AS label_value""",
        """CASE WHEN doc_id IS NOT NULL THEN 'document'
                WHEN lpn_id IS NULL THEN 'none'
                WHEN tracking_nbr IS NULL THEN 'number'
                ELSE 'tracking' END AS found_in""",
        "doc_id",
    )


def resolve_label_actions(
    print_commands: DataFrame,
    cartons: DataFrame,
    docs: DataFrame,
    facilities: DataFrame,
    setup: DataFrame,
) -> DataFrame:
    """Resolve each print command to a label to print or a carrier request that must run first.

    The optional `wiped`, `new_label` and `new_tracking` columns are overlaid on the stored values.
    """
    requested_numbers = print_commands.select("carton_number")
    cartons = join_dimension(
        cartons,
        requested_numbers.toDF("tc_lpn_id"),
        "tc_lpn_id",
        "left_semi",
        ["lpn_id"],
    )
    docs = join_dimension(
        docs, requested_numbers.toDF("object_id"), "object_id", "left_semi", ["doc_id"]
    )
    resolved_cartons = resolve_vias_and_labels(
        cartons, facilities, setup, "tracking_nbr"
    )
    carton_labels = with_label_value(resolved_cartons, docs).selectExpr(
        "tc_lpn_id AS carton_number", "chosen_via", "label_value", "found_in", "label"
    )
    via_when_clauses = " ".join(
        f"WHEN {is_in('ship_via', vias)} THEN '{action}'"
        for action, vias in VIA_ACTIONS.items()
    )
    enriched_commands = skew_join(
        print_commands, carton_labels, ["carton_number"], ["feed_id"]
    )
    if "wiped" in print_commands.columns:
        enriched_commands = enriched_commands.withColumn(
            "label_value", F.expr(_CHANGED_LABEL_VALUE)
        )
    return enriched_commands.selectExpr(
        *print_commands.columns,
        "coalesce(chosen_via, 'ERRR') AS ship_via",
        f"""CASE {via_when_clauses}
                 WHEN coalesce(label_value, '0') = '0' THEN 'lookup_error'
                 WHEN startswith(label_value, 'http') THEN 'fetch'
                 WHEN label_value = carton_number THEN 'create'
                 ELSE 'get_label' END AS label_action""",
        "IF(label_action = 'fetch', label_value, NULL) AS label_url",
        f"IF(label_action = 'lookup_error', {FAILURE_CODES['lookup_error']}, NULL) AS error_code",
        "label",
    )


def build_follow_up_commands(actions: DataFrame) -> DataFrame:
    """Build a command with a unique file_name for each action that needs a carrier request."""
    command_type = map_value("label_action", FOLLOW_UPS)
    return actions.where(NEEDS_FOLLOW_UP).selectExpr(
        render_template("{carton_number}_{feed_id}") + " AS file_name",
        render_template("{kind}|{carton_number}|{printer}|", kind=command_type)
        + " AS command",
        "CAST(feed_id AS STRING) AS command_key",
        "carton_number",
        "started_at",
    )


def with_error_label(actions: DataFrame) -> DataFrame:
    """Replace `label` with label_text, an error label for actions that ended with no label_url."""
    message_expr = (
        f"IF(error_code IS NULL, {ERROR_TEXT}, {render_template(PRINT_FAILURE_TEXT)})"
    )
    return actions.selectExpr(
        "* EXCEPT (label)",
        f"IF(label_url IS NULL, {error_markup(message_expr)}, NULL) AS label_text",
    )


def compute_label_coverage(
    cartons: DataFrame, docs: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Count the on-board cartons per store that are untracked, unlabelled or covered by a label."""
    on_board_cartons = cartons.where(f"{OUTBOUND} AND {ON_BOARD}").selectExpr(
        "lpn_id",
        "tc_lpn_id",
        "coalesce(d_facility_alias_id, '(none)') AS store",
        "tracking_nbr IS NOT NULL AS tracked",
    )
    labels = live_labels(docs).selectExpr(
        "tc_lpn_id", "startswith(doc_url, 'http') AS usable"
    )
    store_counts = aggregate_by_key(
        skew_join(on_board_cartons, labels, ["tc_lpn_id"], ["lpn_id"]),
        ["store"],
        "count(*) AS carton_count",
        "count_if(NOT tracked) AS untracked",
        "count_if(tracked AND usable) AS covered",
    )
    store_names = facilities.selectExpr("facility_alias_id AS store", "facility_name")
    return join_dimension(store_counts, store_names, "store").selectExpr(
        "store",
        "facility_name",
        "carton_count",
        "untracked",
        "carton_count - untracked - covered AS unlabelled",
        "covered",
        "covered / carton_count AS coverage",
    )
