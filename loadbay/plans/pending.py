"""Queues of pending commands, and the result of each command."""

from pyspark.sql import DataFrame

from loadbay.sources.folders import Folder
from loadbay.sources.schemas import Table
from loadbay.sources.warehouse import Warehouse

# Held by any job that executes commands or completes upgrades.
COMMANDS_LOCK = "commands"

# Sweep and print jobs serialize their queue writes with a lock.
QUEUE_LOCK_TIMEOUT_SECONDS = 3600

PENDING_COMMANDS = Table(
    "pending_commands",
    ("file_name", "command"),
    """file_name string, command string, origin string, command_key string, command_value string,
    started_at timestamp_ntz""",
)

# Text log line ids are hashes. The key includes the command so that a collision loses no data.
COMMAND_QUEUES = Table(
    "command_queues",
    ("feed_id", "command_type", "command_value"),
    """feed_id bigint, command_type string, command_value string, subject string,
    printer string, is_known boolean, started_at timestamp_ntz""",
    partition_by="command_type",
)

# States: 'done' (requests sent), 'rejected' (with a reason) or 'open' (upgrade in progress).
COMMAND_RESULTS = Table(
    "command_results",
    ("command_key", "origin"),
    "origin string, command_key string, state string, reason string",
)


def queue_commands(
    warehouse: Warehouse,
    origin: str,
    commands_df: DataFrame,
    value_expr: str,
    started_at_expr: str,
    key_expr: str = "file_name",
) -> None:
    """Enqueue commands, skipping any whose (file_name, command) key is already in the queue."""
    entries_df = commands_df.selectExpr(
        "file_name",
        "command",
        f"'{origin}' AS origin",
        f"{key_expr} AS command_key",
        f"{value_expr} AS command_value",
        f"{started_at_expr} AS started_at",
    )
    queue = warehouse.stored(PENDING_COMMANDS)
    with warehouse.lock(PENDING_COMMANDS.name, QUEUE_LOCK_TIMEOUT_SECONDS):
        queue.add_new(entries_df.distinct())
        queue.tidy()


class QueueConsumer:
    """Incremental reader of the queue commits that a named consumer has not yet acknowledged.

    Acknowledged commits are never reread. Delivery is at-least-once: rows are redelivered until
    acknowledged, so a consumer that fails midway loses nothing.
    """

    def __init__(self, warehouse: Warehouse, consumer_name: str):
        self._warehouse = warehouse
        self._receipts = Folder(
            warehouse.spark, f"{warehouse.store_dir}/_receipts/{consumer_name}"
        )
        self._acknowledged = set(self._receipts.names())
        self._taken: list[str] = []

    def __bool__(self) -> bool:
        return bool(self._taken)

    def take(self, queue: Table) -> DataFrame:
        """Return unacknowledged rows, skipping compacted commits as they duplicate earlier ones."""
        stored_table = self._warehouse.stored(queue)
        original_commits = (
            commit
            for commit in stored_table.commits()
            if commit.first_number == commit.number
        )
        commits_by_name = {
            f"{queue.name}-{commit.name}": commit for commit in original_commits
        }
        new_commits = {
            name: commit
            for name, commit in commits_by_name.items()
            if name not in self._acknowledged
        }
        self._taken += new_commits
        return (
            stored_table.rows_of(*new_commits.values())
            if new_commits
            else queue.empty(self._warehouse.spark)
        )

    def acknowledge(self) -> None:
        """Mark every commit read by `take` as processed."""
        for name in self._taken:
            self._receipts.touch(name)
