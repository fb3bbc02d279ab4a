"""Check that each job with an exact expected result produces it on sample and edge-case data."""

import pytest

from loadbay.catalog import jobs
from loadbay.operators.hot_keys import HOT_KEY_ROWS
from loadbay.operators.sizing import BROADCAST_BYTES
from tests.expected import EXACT_JOBS, compute_expected_rows
from tests.support.cases import run_selected_cases
from tests.support.results import assert_same_rows, collect_records

# Together, these jobs cover every code path that splits a hot key or prunes a large table.
SPLITTING_JOBS = [
    "asn_carton_discrepancies",
    "carton_lookup_store",
    "carton_trace",
    "create_request_multi",
    "customs_items",
    "history_status_rebuild",
    "late_print_audit",
    "load_part_numbers",
    "open_command_stream",
    "print_service_job",
    "request_response_pairing",
    "tracking_conflict_groups",
    "upgrade_ship_unit_job",
]


@pytest.fixture(scope="module")
def results(request, spark, awkward, sample):
    exports = {"awkward": awkward, "sample": sample}
    return run_selected_cases(
        request,
        test_result,
        lambda name, rows: collect_records(jobs()[name](spark, exports[rows])),
    )


@pytest.mark.parametrize("rows", ["awkward", "sample"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_result(request, results, name, rows):
    expected = compute_expected_rows(name, request.getfixturevalue(rows))
    assert expected
    assert_same_rows(results[request.node].result(), expected)


@pytest.fixture(scope="module")
def results_as_if_large(request, spark, awkward):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, 2)
    session.conf.set(BROADCAST_BYTES, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return run_selected_cases(
        request,
        test_plan_for_large_tables,
        lambda name: collect_records(jobs()[name](session, awkward)),
    )


@pytest.mark.parametrize("name", SPLITTING_JOBS)
def test_plan_for_large_tables(request, results_as_if_large, awkward, name):
    assert_same_rows(
        results_as_if_large[request.node].result(), compute_expected_rows(name, awkward)
    )


def test_only_approximate_and_id_generating_jobs_lack_exact_checks():
    assert set(jobs()) - set(EXACT_JOBS) == {
        "approx_heavy_items",
        "approx_printed_cartons",
        "approx_response_latency",
        "asn_mismatch_risk_model",
        "carton_weight_model",
        "print_volume_forecast",
        "message_log_append",
        "session_id_assign",
    }
