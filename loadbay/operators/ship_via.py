"""Select the ship via for a carton's label by applying routing rules in priority order."""

from pyspark.sql import DataFrame

from loadbay import codes
from loadbay.functions.text import site_code, map_value
from loadbay.operators.cartons import INTERNATIONAL, get_first_carton_per_number_or_null
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import join_dimension
from loadbay.operators.setup import get_code_rows

# Carton columns required by the routing rules.
RULE_INPUTS = (
    "lpn_facility_status",
    "ship_via",
    "misc_instr_code_5",
    "d_facility_alias_id",
)

_VIA_FROM_CARTON = f"""CASE WHEN lpn_id IS NULL THEN 'ERRR'
    WHEN lpn_facility_status = {codes.LOADED} THEN 'LOAD'
    WHEN lpn_facility_status = {codes.SHIPPED} THEN 'SHPD'
    WHEN lpn_facility_status > {codes.MAX_LABELLED_STATUS} THEN 'ERRR'
    WHEN {INTERNATIONAL} THEN ship_via END"""

_RULE_RESULT = map_value(
    "rule.code_value", codes.CARRIER_VIA_MAP, otherwise="rule.code_value"
)


def with_chosen_via(cartons: DataFrame, setup: DataFrame) -> DataFrame:
    """Add site, chosen_via, the applied rule_id, and the unknown_via and ambiguous_rule flags.

    A row with a null lpn_id represents a carton number with no outbound carton.
    """
    carriers = get_code_rows(setup, "VIA").selectExpr(
        "code_id AS ship_via", f"carrier_code <=> '{codes.PARCEL_CARRIER}' AS is_parcel"
    )
    enriched = cartons.selectExpr(
        "*",
        f"IF(lpn_id IS NULL, NULL, {site_code('misc_instr_code_5')}) AS site",
        "coalesce(ship_via, 'DFLT') AS via_or_default",
        f"{_VIA_FROM_CARTON} AS by_carton",
    )
    enriched = join_dimension(enriched, carriers, "ship_via")
    enriched = _with_rule(
        enriched, setup, "STORE_VIA", "d_facility_alias_id", "store_rule"
    )
    enriched = _with_rule(
        enriched, setup, "ALT_VIA", "via_or_default", "alternate_rule"
    )
    return (
        enriched.selectExpr(
            "*", "coalesce(by_carton, IF(is_parcel, ship_via, NULL)) AS settled"
        )
        .selectExpr(
            "*",
            "IF(settled IS NULL, coalesce(store_rule, alternate_rule), NULL) AS rule",
        )
        .selectExpr(
            *cartons.columns,
            "site",
            f"coalesce(settled, {_RULE_RESULT}, 'DFLT') AS chosen_via",
            "rule.setup_id AS rule_id",
            "by_carton IS NULL AND ship_via IS NOT NULL AND is_parcel IS NULL AS unknown_via",
            "(rule.candidates > 1) IS TRUE AS ambiguous_rule",
        )
    )


def choose_vias(cartons: DataFrame, setup: DataFrame) -> DataFrame:
    """Apply `with_chosen_via` to every carton number, using its first outbound carton."""
    return with_chosen_via(
        get_first_carton_per_number_or_null(cartons, *RULE_INPUTS), setup
    )


def compute_rule_usage(routed_cartons: DataFrame, setup: DataFrame) -> DataFrame:
    """Count the cartons each alternate or store rule routed and rerouted; flag shadowed rules."""
    usage = aggregate_by_key(
        routed_cartons.withColumnRenamed("rule_id", "setup_id"),
        ["setup_id"],
        "count(*) AS decided",
        "count_if(chosen_via IS DISTINCT FROM ship_via) AS rerouted",
    )
    rules = setup.where("code_type IN ('ALT_VIA', 'STORE_VIA')")
    rule_key = ["code_type", "code_id", "qualifier", "carrier_code"]
    effective_rules = aggregate_by_key(rules, rule_key, "min(setup_id) AS winner")
    return (
        rules.join(effective_rules, rule_key, "left")
        .join(usage, "setup_id", "left")
        .selectExpr(
            "setup_id",
            "code_type",
            "code_id",
            "qualifier",
            "coalesce(decided, 0) AS decided",
            "coalesce(rerouted, 0) AS rerouted",
            "(winner < setup_id) IS TRUE AS shadowed",
        )
    )


def _with_rule(
    cartons: DataFrame,
    setup: DataFrame,
    code_type: str,
    join_key: str,
    output_column: str,
) -> DataFrame:
    parcel_setup = setup.where(f"carrier_code = '{codes.PARCEL_CARRIER}'")
    rules = get_code_rows(parcel_setup, code_type, "qualifier").selectExpr(
        f"code_id AS {join_key}",
        "qualifier AS site",
        f"struct(setup_id, code_value, candidates) AS {output_column}",
    )
    return join_dimension(cartons, rules, [join_key, "site"])
