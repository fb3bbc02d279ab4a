"""Expected results for each job, from its SQL statement or a brute-force implementation."""

from loadbay.catalog import jobs
from loadbay.plans.statements import has_statement
from tests.brute_force import (
    carrier,
    cartons,
    commands,
    history,
    notices,
    overviews,
    responses,
)
from tests.support.exports import Export

_BRUTE_FORCE = {
    name: function
    for module in (carrier, cartons, commands, history, notices, overviews, responses)
    for name, function in vars(module).items()
}

EXACT_JOBS = [name for name in jobs() if has_statement(name) or name in _BRUTE_FORCE]


def compute_expected_rows(name: str, export: Export) -> list[dict]:
    return (
        export.by_sql(name) if has_statement(name) else list(_BRUTE_FORCE[name](export))
    )
