"""Names and settings of one dimension-sync deployment.

Everything the job compares against (database names, the rule table, change
types) is a parameter here, so the same code serves any capture feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Change types sent by the capture tool for row changes and snapshot replays.
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
BOOTSTRAP_INSERT = "bootstrap-insert"
BOOTSTRAP_START = "bootstrap-start"
BOOTSTRAP_COMPLETE = "bootstrap-complete"

# Rule change types the sync knows how to apply.
RULE_TYPES = (INSERT, BOOTSTRAP_INSERT, UPDATE, DELETE)

# Field names of a routing rule, in snake case and in the camel case some
# writers of the rule table use.
RULE_FIELDS = ("source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key")
RULE_FIELDS_CAMEL = ("sourceTable", "sinkTable", "sinkColumns", "sinkFamily", "sinkRowKey")

# A sink table name must be a plain identifier before it reaches the catalog.
SINK_NAME_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]*$"


@dataclass(frozen=True)
class SyncConfig:
    """Which events the sync admits and where its rules come from."""

    business_db: str
    config_db: str
    rule_table: str = "table_process_dim"
    # Keep only the columns a rule lists. False writes every column of the
    # row image, as a sync without projection would.
    project_columns: bool = True
    # Source tables replayed by a snapshot load, in replay order after the
    # rule table.
    snapshot_tables: tuple[str, ...] = field(
        default=("customer_info", "customer_label", "product_info", "real_time_event_definition")
    )

    @property
    def admitted_databases(self) -> tuple[str, str]:
        return (self.business_db, self.config_db)
