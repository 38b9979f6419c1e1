"""Exceptions for sync failures that callers should distinguish from unexpected errors."""


class SyncError(Exception):
    """A job ran, but its result must not be trusted or applied."""


class CountMismatch(SyncError):
    """The active record counts in the source and the warehouse differ."""

    def __init__(self, object_type: str, source_count: int, target_count: int) -> None:
        super().__init__(
            f"{object_type}: {source_count} live ids in the source, {target_count} active rows "
            f"in the warehouse (difference {source_count - target_count})"
        )


class TooManyDeletions(SyncError):
    """The deletion threshold was exceeded, which suggests the source listing is incomplete."""

    def __init__(self, vanished: int, active: int, max_fraction: float) -> None:
        super().__init__(
            f"refusing to flag {vanished} of {active} active ids as deleted; "
            f"the allowed share is {max_fraction}"
        )


class UnknownFeed(SyncError):
    """A feed is missing the raw record columns and would otherwise appear to have no changes."""

    def __init__(self, object_type: str, columns: list[str]) -> None:
        super().__init__(
            f"the feed of {object_type} is neither raw records nor a log: {columns}"
        )
