"""Options that control how input rows are parsed and merged."""

from dataclasses import dataclass

from funnelmart.plans.staging import PropertyPolicy


@dataclass(frozen=True)
class Rules:
    """Input handling options for a job.

    ``strict`` fails on rows that would otherwise be quarantined. ``multiline`` lets a quoted CSV
    field span lines; without it each line is a record, and an unbalanced quote corrupts only that record.
    """

    strict: bool = False
    property_policy: PropertyPolicy = PropertyPolicy.LAST_BATCH
    multiline: bool = False


LENIENT_OPTIONS = Rules()
