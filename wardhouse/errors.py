"""Exceptions that jobs raise explicitly. All of them leave the stored tables unchanged."""


class WardhouseError(Exception):
    """Base class for errors caused by invalid job input or table state."""


class SchemaMismatchError(WardhouseError):
    """A source table is missing a declared column or has a column of the wrong type."""


class LoadOrderError(WardhouseError):
    """A load is out of order with respect to the warehouse's load history."""


class IntegrityError(WardhouseError):
    """The warehouse violates its constraints. ``broken`` maps each violated constraint to its offending row count."""

    def __init__(self, violation_counts: dict[str, int]) -> None:
        self.broken = violation_counts
        super().__init__(
            "; ".join(
                f"{name}: broken by {row_count} rows"
                for name, row_count in sorted(violation_counts.items())
            )
        )


class ConcurrentCommitError(WardhouseError):
    """Another job committed first. Retry this job against the new state."""


class MissingTableError(WardhouseError, KeyError):
    """A required table has not been written."""


class TableNameConflictError(WardhouseError):
    """The session catalog already has a table with this name that the warehouse did not register."""
